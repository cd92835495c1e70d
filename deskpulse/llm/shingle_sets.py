"""Documents as sets of distinct word shingles, and exact comparison of pairs.

Documents with equal sets are one *node*, named by a hash of the set, so copies
are never compared. Sets are read only for the nodes that some pair names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.bitmaps import is_wanted, slot, wanted_slots
from deskpulse.llm.storage import stored
from deskpulse.llm.words import Words, mix, slices

_CLASSES = 256


def shingle_sets(text: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each document's distinct shingles of lower-cased words, sorted."""
    shingles, first = Words(text, lower=True).shingles(words=words)
    for a, b in zip(first[:-1], first[1:]):
        s = np.sort(shingles[a:b])
        yield s[np.concatenate([[True], s[1:] != s[:-1]])] if b > a else s


def node_of(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    total = mix(shingles ^ np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].view(np.int64))


def document_nodes(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node`` (NULL without words) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [(len(s), node_of(s) if len(s) else None) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.int64())], ["doc_id", "n_shingles", "node"])

    return stored(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long"), "shingle-sets")


def _node_sets(wanted, words: int):
    """Sets of the documents whose bit is set in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(is_wanted(wanted, np.asarray(batch.column(0)))))
            nodes, sets, classes = [], [], []
            for s in shingle_sets(batch.column(1), words):
                if len(s):
                    nodes.append(node_of(s))
                    sets.append(s.tobytes())
                    classes.append(np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=_CLASSES).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary()), pa.array(classes, pa.binary())], ["node", "shingles", "classes"])

    return run


def sets_of(pairs: DataFrame, documents: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The sets of the nodes in ``pairs``, each read from one document.

    A bitmap of fixed size names these documents, so texts are not shuffled;
    documents that share a bit by chance bring sets that no pair asks for."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    own_slot = slot(F.xxhash64("doc_id")).alias("slot")
    wanted = wanted_slots(documents.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select(own_slot))
    sets = docs.select(own_slot, "text").mapInArrow(_node_sets(wanted, words), "node long, shingles binary, classes binary")
    return stored(sets, "node-sets")


def _flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, shingles in zip(batch.column(0), batch.column(1)):
            s = np.frombuffer(shingles.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(s), node.as_py())), pa.array(np.full(len(s), len(s), np.int32)), pa.array(s)], ["node", "n", "key"])


def rare_prefixes(sets: DataFrame, per_cent: int) -> DataFrame:
    """The shingles by which nodes in ``sets`` can find every node they link to.

    Shingles are ordered by how many of these nodes hold them, rare ones first.
    Linked sets share one of the first ``n - ceil(t * n) + 1``; ``place`` is the
    number of shingles before it."""
    rows = sets.select("node", "shingles").dropDuplicates(["node"]).mapInArrow(_flat, "node long, n int, key long")
    held = rows.groupBy("key").agg(F.count(F.lit(1)).alias("held"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("held", "key")) - 1
    first = rows.join(held, "key").withColumn("place", place).filter(f"place <= n - (n * {per_cent} + 99) div 100")
    return first.filter("held > 1").drop("held")


def _may_reach(per_cent: int):
    """Two sets share at most the lesser of their counts in each hash class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.int32).reshape(-1, _CLASSES) for k in ("classes_a", "classes_b"))
            size = (a + b).sum(axis=1, dtype=np.int64)
            overlap = np.minimum(a, b).sum(axis=1, dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(100 * overlap >= per_cent * (size - overlap)))

    return run


def _linked(per_cent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= per_cent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both nodes of each pair. ``nodes`` may repeat a node: equal rows stay one."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def by_suffix(pairs: DataFrame, sets: DataFrame, per_cent: int) -> DataFrame:
    """The suffix filter: pairs whose counts of shingles per hash class allow a link."""
    return with_both(pairs, sets, "classes").mapInArrow(_may_reach(per_cent), "a long, b long")


def verified(pairs: DataFrame, sets: DataFrame, per_cent: int) -> DataFrame:
    """Pairs whose whole sets reach the threshold."""
    return with_both(pairs, sets, "shingles").mapInArrow(_linked(per_cent), "a long, b long")


def named_groups(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` among the documents that its node's links lead to."""
    nodes = documents.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("lowest")).join(groups, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    lowest = nodes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = stored(nodes.join(lowest, "component").select("node", "component_id"), "named-groups")
    return documents.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
