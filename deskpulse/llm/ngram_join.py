"""Similarity join of documents on word n-grams, and its linked groups.

Two documents link when the Jaccard similarity of their sets of distinct
five-word shingles reaches the threshold. The join never compares all pairs:

* Equal sets are one *node*; copies join it without any comparison.
* Shingles have one global order, rare ones first. Two sets that reach the
  threshold share a shingle among the first ``n - ceil(t * n) + 1`` of each,
  so only these prefixes are shuffled and matched.
* Length and positional filters drop matches that cannot reach the threshold.
  A suffix filter bounds the overlap from counts of shingles per hash class.
* What is left is verified exactly, once per pair. Groups merge in rounds, and
  pairs within a group need no comparison, so a group of near copies costs work
  in proportion to its size.

Shingle rarity comes from a fixed-size table of document frequencies per hash
bucket over all documents. It steers the order only; any order is correct.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.grouping import linked_groups, shared_keys
from deskpulse.llm.shingle_sets import by_suffix, document_nodes, named_groups, node_of, sets_of, shingle_sets, verified
from deskpulse.llm.words import SHINGLE_WORDS, slices

THRESHOLD = 75  # per cent
_BUCKET_BITS, _PART_BITS = 22, 18


def _packed(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.tobytes(), 1)


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts), dtype=np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _BUCKET_BITS, dtype=np.int64)
    for batch in slices(batches):
        found = [s & np.uint64(len(counts) - 1) for s in shingle_sets(batch.column(1), SHINGLE_WORDS)]
        counts += np.bincount(np.concatenate(found).astype(np.int64), minlength=len(counts))
    parts = counts.reshape(-1, 1 << _PART_BITS)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([_packed(p) for p in parts], pa.binary())], ["part", "counts"])


def _total(table: pa.Table) -> pa.Table:
    total = np.zeros(1 << _PART_BITS, dtype=np.int64)
    for counts in table.column("counts"):
        total += _unpacked(counts.as_py())
    return table.select(["part"]).slice(0, 1).append_column("counts", pa.array([_packed(total)], pa.binary()))


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """A level from 0 (rare) to 63 for each hash bucket, from the number of
    documents holding its shingles. The size is fixed: one byte a bucket."""
    rows = docs.select("doc_id", "text").mapInArrow(_frequencies, "part int, counts binary")
    parts = rows.groupBy("part").applyInArrow(_total, "part int, counts binary").collect()
    levels = np.zeros((1 << (_BUCKET_BITS - _PART_BITS), 1 << _PART_BITS), dtype=np.uint8)
    for part, total in parts:
        levels[part] = np.minimum(63, np.log2(_unpacked(total) + 1) * 2)
    return levels.ravel()


def _prefixes(levels, per_cent: int):
    """Rows of the prefix index; copies within a task are indexed once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, seen = levels.value, set()
        for batch in slices(batches):
            grams, nodes, sizes = [], [], []
            for s in shingle_sets(batch.column(1), SHINGLE_WORDS):
                if not len(s) or (node := node_of(s)) in seen:
                    continue
                seen.add(node)
                order = (level[s & np.uint64(len(level) - 1)].astype(np.uint64) << np.uint64(58)) | (s >> np.uint64(6))
                length = len(s) - (-(-len(s) * per_cent // 100)) + 1
                grams.append(np.sort(np.partition(order, length - 1)[:length]))
                nodes.append(node)
                sizes.append(len(s))
            if grams:
                lengths = [len(g) for g in grams]
                place = np.arange(sum(lengths)) - np.repeat(np.cumsum([0, *lengths[:-1]]), lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), lengths)),
                    pa.array(np.repeat(np.array(sizes, np.int32), lengths)), pa.array(place.astype(np.int32))], ["key", "node", "n", "place"])

    return run


def near_duplicate_groups(docs: DataFrame, per_cent: int = THRESHOLD) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest ``doc_id`` that its links lead to.

    A document with fewer than five words has one shingle, all its words. One
    without words, or with NULL text, has none and stands alone. Repeated rows
    give repeated rows; a NULL ``doc_id`` is kept and never names a group."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    documents = document_nodes(docs, SHINGLE_WORDS)

    def compare(pairs: DataFrame) -> DataFrame:
        sets = sets_of(pairs, documents, docs, SHINGLE_WORDS)
        return verified(by_suffix(pairs, sets, per_cent), sets, per_cent)

    levels = docs.sparkSession.sparkContext.broadcast(shingle_rarity(docs))
    prefixes = docs.mapInArrow(_prefixes(levels, per_cent), "key long, node long, n int, place int")
    return named_groups(documents, linked_groups(shared_keys(prefixes), compare, per_cent))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents in the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
