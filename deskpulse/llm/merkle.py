"""Merkle manifest of a data set: one root digest, and for each row the proof
that it belongs to it.

Rows are the leaves of one tree for each group (a language, say), and the roots
of these trees are the leaves of a top tree. In each level every two consecutive
nodes become the digest of both; a last single one becomes the digest of itself.

A tree may hold a third of all rows, so no task sees a whole one. It is cut into
*superblocks* of consecutive leaves. First each superblock is reduced to its own
digest, and the paths from there to the root, which are few, are worked out the
same way. Then the leaves and the path of their superblock are cogrouped: one
task finishes the local levels, completes each leaf's proof and folds it.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored
from deskpulse.operators.broadcast import bounded_broadcast
from deskpulse.operators.numbering import number_in_order

LEVELS = 12  # of a superblock: 4096 leaves
_PATHS = "tree string, pos long, id string, leaf string, turns string, proof array<string>, root string, folded string"


def digest(*parts: str) -> str:
    """Lower-case hex SHA-256 of the concatenated parts."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fold(leaf: str, turns: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to. ``turns`` has a letter for
    each level: the sibling stands on the left (``l``), right (``r``) or is absent (``-``)."""
    siblings = iter(proof)
    for turn in turns:
        leaf = digest(leaf) if turn == "-" else digest(next(siblings), leaf) if turn == "l" else digest(leaf, next(siblings))
    return leaf


def _levels(nodes: list[str], height: int | None) -> list[list[str]]:
    """All levels from ``nodes`` up: ``height`` steps, or until one node is left."""
    levels = [nodes]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def _height(size: int, levels: int) -> int | None:
    return levels if size > 1 << levels else None


def _superblocks(nodes: DataFrame, levels: int) -> DataFrame:
    """The digest of each superblock, as nodes of a smaller tree."""

    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = _levels(block.sort_values("pos")["leaf"].tolist(), _height(size, levels))[-1]
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "size": [-(-size >> levels)], "leaf": top})

    rows = nodes.select("tree", "pos", "size", "leaf").groupBy("tree", F.shiftright("pos", levels).alias("block"))
    return stored(rows.applyInPandas(reduce, "tree string, pos long, size long, leaf string"), "superblocks")


def _with_paths(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """Complete and fold the path of each node, given those of the superblocks."""

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("pos"), above.iloc[0]
        tops, turns_above = list(above["proof"]), above["turns"]
        tree = _levels(block["leaf"].tolist(), _height(int(block["size"].iloc[0]), levels))[:-1]
        turns, proofs = [], []
        for i in range(len(block)):
            turn, proof = "", []
            for nodes in tree:
                other = i ^ 1
                turn += "-" if other >= len(nodes) else "l" if i & 1 else "r"
                proof += nodes[other:other + 1]
                i >>= 1
            turns.append(turn + turns_above)
            proofs.append(proof + tops)
        folded = [fold(*path) for path in zip(block["claim"], turns, proofs)]
        return pd.DataFrame({"tree": block["tree"], "pos": block["pos"], "id": block["id"], "leaf": block["leaf"], "turns": turns, "proof": proofs, "root": above["root"], "folded": folded})

    blocks = nodes.withColumn("block", F.shiftright("pos", levels)).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "pos")).applyInPandas(finish, _PATHS)


def _tree_paths(nodes: DataFrame, levels: int) -> DataFrame:
    """``turns``, ``proof`` and ``root`` of each node ``(tree, pos, size, leaf)`` within its tree."""
    blocks = _superblocks(nodes, levels)
    if blocks.filter("size > 1").limit(1).count():
        outer = _tree_paths(blocks, levels)
    else:
        outer = blocks.select("tree", "pos", F.lit("").alias("turns"), F.expr("cast(array() as array<string>)").alias("proof"), F.col("leaf").alias("root"))
    return stored(_with_paths(nodes.withColumns({"id": F.lit(None).cast("string"), "claim": F.col("leaf")}), outer, levels), "paths")


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Proofs for ``leaves``: ``id`` (string), ``tree`` (string, may be NULL),
    ``place`` (sets the order within a tree), ``leaf`` and ``claim``, digests.

    Returns ``id``, ``leaf``, ``subroot`` (of its tree), ``root`` (of all),
    ``turns`` and ``proof`` (siblings up to the root) and ``folded``: the root
    that ``claim`` in place of ``leaf`` leads to. Trees stand in the byte order
    of their names, NULL first. Rows equal in ``place`` and digest are leaves of
    their own, next to each other. No leaves give no rows."""
    name = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))  # keeps the order and has no NULL
    order = F.struct("place", "leaf", "claim", "id")
    leaves = stored(leaves.select(name.alias("tree"), order.alias("at")), "leaves")
    sizes = stored(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "trees")
    nodes = number_in_order(leaves, "tree", "at", "number").select("tree", "at.leaf", "at.claim", "at.id", (F.col("number") - 1).alias("pos"))
    nodes = stored(nodes.join(bounded_broadcast(sizes), "tree"), "leaves")

    blocks = _superblocks(nodes, levels)
    paths = _tree_paths(blocks, levels)
    roots = paths.filter("pos = 0").select("tree", F.col("root").alias("leaf"))
    top = number_in_order(roots.withColumn("all", F.lit("")), "all", "tree", "number").select("tree", "leaf", F.col("all"), (F.col("number") - 1).alias("pos"))
    top = stored(top, "subroots")
    top_paths = _tree_paths(top.select(F.col("all").alias("tree"), "pos", "leaf", F.lit(top.count()).alias("size")), levels)
    top = top.join(top_paths.select("pos", "turns", "proof", "root"), "pos").select(
        "tree", F.col("turns").alias("top_turns"), F.col("proof").alias("top_proof"), F.col("root").alias("top_root"), F.col("leaf").alias("subroot"))
    outer = paths.join(bounded_broadcast(top), "tree").select(
        "tree", "pos", F.concat("turns", "top_turns").alias("turns"), F.concat("proof", "top_proof").alias("proof"), F.col("top_root").alias("root"))
    proofs = _with_paths(nodes, outer, levels)
    return proofs.join(bounded_broadcast(top.select("tree", "subroot")), "tree").select("id", "leaf", "subroot", "root", "turns", "proof", "folded")


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the value; NULL as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in texts]), 256)


def document_manifest(docs: DataFrame, claimed: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """The manifest of a document table, with one tree for each ``lang`` in the
    order of ``doc_id``.

    ``claimed`` gives expressions for columns as somebody else reports them, a
    copy of the table for example; they are checked against the proofs. Returns
    ``doc_id``, ``leaf``, ``subroot``, ``root``, ``turns``, ``proof``, ``folded``
    (where the claim leads) and ``verified``. NULLs differ from empty texts;
    columns other than id, source, language, length and text are not covered."""
    own = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    leaves = docs.select(F.col("doc_id").cast("string").alias("id"), F.col("lang").alias("tree"), F.col("doc_id").alias("place"),
                         row_digest(*own.values()).alias("leaf"), row_digest(*(own | (claimed or {})).values()).alias("claim"))
    proofs = manifest(leaves, levels).withColumn("verified", F.col("folded") == F.col("root"))
    return proofs.select(F.col("id").cast("long").alias("doc_id"), "leaf", "subroot", "root", "turns", "proof", "folded", "verified")
