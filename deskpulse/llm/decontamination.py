"""Benchmark decontamination: find benchmark items quoted in documents.

Documents are compared with an item in windows of the item's own size, or as a
whole if they are shorter. The
SimHash fingerprint of a window's five-word shingles is looked up among the
items' fingerprints through blocks of eight bits: two fingerprints at most 23
bits apart differ by at most two bits in one of their eight blocks, so the
lookup finds every item within that radius. Candidates are then verified by
the exact weighted Jaccard similarity of their shingles, counted with
repetition.

A window can only reach the threshold if enough of its shingles occur in the
benchmark at all, so only such windows are fingerprinted. The items travel to
the tasks in groups of bounded size, and each group meets all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.words import Words, slices

THRESHOLD = 75  # per cent
RADIUS = 23
ITEMS_AT_ONCE = 5000
_FILTER_BITS = 22
_WINDOWS_AT_ONCE = 2048

_NEAR = np.array([[(x ^ y).bit_count() <= RADIUS // 8 for y in range(256)] for x in range(256)])


def fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash, as eight bytes a row, of the windows of ``size`` shingles at ``starts``."""
    windows = shingles[starts[:, None] + np.arange(size)]
    bits = np.unpackbits(windows.view(np.uint8).reshape(len(starts), size, 8), axis=2)
    return np.packbits(bits.sum(axis=1, dtype=np.int32) * 2 > size, axis=1)


class ItemIndex:
    """Items of a benchmark by the number of their shingles, with the blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int, str]], per_cent: int = THRESHOLD):
        self.per_cent = per_cent
        shingles, first = Words(pa.array([text for _, text in items], pa.string()), lower=True).shingles()
        sizes = np.diff(first)
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[shingles & np.uint64(len(self.filter) - 1)] = True
        self.shingles = np.unique(shingles)
        self.groups = []
        for size in np.unique(sizes[sizes > 0]):
            own = np.flatnonzero(sizes == size)
            prints = fingerprints(shingles, first[own], int(size))
            counts = [Counter(shingles[first[i]:first[i + 1]].tolist()) for i in own]
            self.groups.append((int(size), [items[i][0] for i in own], prints, counts))

    def known(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in the benchmark."""
        found = self.filter[shingles & np.uint64(len(self.filter) - 1)]
        at = np.flatnonzero(found)
        found[at] = np.isin(shingles[at], self.shingles)
        return found

    def near(self, prints: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of windows and items whose fingerprints are within the radius."""
        close = np.zeros((len(prints), len(items)), dtype=bool)
        for block in range(8):
            close |= _NEAR[prints[:, block]][:, items[:, block]]
        window, item = np.nonzero(close)
        within = np.bitwise_count(prints[window] ^ items[item]).sum(axis=1) <= RADIUS
        return window[within], item[within]

    def matches(self, shingles: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Per item quoted in one document: the best window's similarity,
        first word and number of shingles."""
        best: dict[int, tuple[float, int, int]] = {}
        hits = np.concatenate([[0], np.cumsum(self.known(shingles))])
        if not hits[-1]:
            return best
        for size, names, items, counts in self.groups:
            if 100 * len(shingles) < self.per_cent * size:
                break  # this and all longer items are too long for the document
            window = min(size, len(shingles))
            both = size + window
            # Windows with c of their shingles in common with an item have similarity c / (both - c) at most.
            enough = -(-both * self.per_cent // (100 + self.per_cent))
            starts = np.flatnonzero(hits[window:] - hits[:-window] >= enough)
            for k in range(0, len(starts), _WINDOWS_AT_ONCE):
                some = starts[k:k + _WINDOWS_AT_ONCE]
                # A whole document is one window, so every item of the size is verified.
                pairs = self.near(fingerprints(shingles, some, size), items) if window == size else (np.zeros(len(items), int), range(len(items)))
                for w, i in zip(*pairs):
                    start = int(some[w])
                    common = (Counter(shingles[start:start + window].tolist()) & counts[i]).total()
                    if 100 * common >= self.per_cent * (both - common):
                        found = (common / (both - common), -start, window)
                        best[names[i]] = max(best.get(names[i], found), found)
        return {item: (similarity, -start, size) for item, (similarity, start, size) in best.items()}


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = Words(batch.column(1), lower=True).shingles()
            touched = np.concatenate([[0], np.cumsum(index.value.known(shingles))])[first]
            rows = []
            for i in np.flatnonzero(np.diff(touched)):
                doc_id = batch.column(0)[int(i)].as_py()
                rows += [(doc_id, item, *found) for item, found in sorted(index.value.matches(shingles[first[i]:first[i + 1]]).items())]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                                             ["doc_id", "item_id", "similarity", "first_word", "n_shingles"])

    return run


def quoted_items(docs: DataFrame, benchmark: DataFrame, per_cent: int = THRESHOLD) -> DataFrame:
    """One row per document and benchmark item found in it: the similarity and
    place of the best window.

    NULL or empty texts on either side match nothing. An item of fewer than
    five words is one shingle and only matches a document that consists of
    it. Repeated items or documents give repeated rows."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, similarity double, first_word long, n_shingles long"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null and text is not null")
    groups = -(-items.count() // ITEMS_AT_ONCE)
    found = spark.createDataFrame([], schema)
    for k in range(groups):
        some = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == k).distinct().orderBy("item_id", "text").collect()
        index = spark.sparkContext.broadcast(ItemIndex([tuple(row) for row in some], per_cent))
        found = found.unionByName(docs.mapInArrow(_search(index), schema)) if k else docs.mapInArrow(_search(index), schema)
    return found


def corpus_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table quoted in the ``documents`` table."""
    return quoted_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
