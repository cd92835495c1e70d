"""Near-duplicate documents by MinHash.

A signature holds the minimum of each of many universal hash functions over a
document's distinct three-word shingles; two signatures agree at a position
with the probability of the sets' Jaccard similarity. Documents that agree in a
whole band of positions meet. Pairs that meet are compared by signature, then
by their whole sets, and links are joined into groups by alternating large-star
and small-star steps. Bands also bring together many documents that are merely
alike; those left over are matched on their rarest shingles before comparison.

At the threshold of 0.85 a pair shares none of the 30 bands of 5 positions once
in 10^7 times, and more similar pairs far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.grouping import linked_groups, shared_keys
from deskpulse.llm.shingle_sets import document_nodes, named_groups, node_of, rare_prefixes, sets_of, shingle_sets, verified, with_both
from deskpulse.llm.storage import stored
from deskpulse.llm.words import mix, slices

THRESHOLD = 85  # per cent
WORDS = 3
BANDS, BAND_ROWS = 30, 5
_POSITIONS = BANDS * BAND_ROWS
_DEVIATIONS = 6  # of the number of agreeing positions, which signatures may fall short by

# Multiply-add hashes modulo 2^64, of which the upper bits are kept.
_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, (_POSITIONS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minima for each set; no set may be empty."""
    shingles = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    minima = [np.minimum.reduceat(shingles * a + b, first) for a, b in _FACTORS]
    return (np.stack(minima, axis=1) >> np.uint64(32)).astype(np.uint32)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The signature of each node; copies within a task give one row."""
    seen = set()
    for batch in slices(batches):
        sets = {node_of(s): s for s in shingle_sets(batch.column(1), WORDS) if len(s)}
        sets = {node: s for node, s in sets.items() if node not in seen}
        if sets:
            seen.update(sets)
            rows = [row.tobytes() for row in signatures(list(sets.values()))]
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.int64()), pa.array([len(s) for s in sets.values()], pa.int32()), pa.array(rows, pa.binary())], ["node", "n", "signature"])


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each band of each signature."""
    for batch in batches:
        if len(batch):
            minima = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), minima.shape[:2])
            for row in range(BAND_ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, :, row])
            nodes, sizes = (np.repeat(np.asarray(batch.column(k)), BANDS) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(nodes), pa.array(sizes), pa.array(np.zeros(len(nodes), np.int32))], ["key", "node", "n", "place"])


def _agreeing(per_cent: int):
    share = per_cent / 100
    least = _POSITIONS * share - _DEVIATIONS * (_POSITIONS * share * (1 - share)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, _POSITIONS) for k in ("signature_a", "signature_b"))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= least))

    return run


def minhash_groups(docs: DataFrame, per_cent: int = THRESHOLD) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest ``doc_id`` that its links lead to.

    A document with fewer than three words has one shingle, all its words. One
    without words, or with NULL text, has none and stands alone. Repeated rows
    give repeated rows; a NULL ``doc_id`` is kept and never names a group. A
    threshold far below the default needs more bands."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    documents = document_nodes(docs, WORDS)
    signed = stored(docs.mapInArrow(_signed, "node long, n int, signature binary"), "signatures")
    meetings = shared_keys(signed.mapInArrow(_banded, "key long, node long, n int, place int"))
    signed = stored(signed.join(meetings.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "signatures")

    def read_sets(pairs: DataFrame) -> DataFrame:
        return sets_of(pairs, documents, docs, WORDS)

    def compare(pairs: DataFrame) -> DataFrame:
        pairs = stored(with_both(pairs, signed, "signature").mapInArrow(_agreeing(per_cent), "a long, b long"), "alike-pairs")
        return verified(pairs, read_sets(pairs), per_cent)

    def sharpen(meetings: DataFrame) -> DataFrame:
        return rare_prefixes(read_sets(meetings.select(F.col("node").alias("a"), F.col("node").alias("b"))), per_cent)

    return named_groups(documents, linked_groups(meetings, compare, per_cent, sharpen))


def corpus_minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table; the first document of each is kept."""
    groups = minhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
