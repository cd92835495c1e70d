"""The manifest against a plain tree. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.merkle import document_manifest, fold

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, root string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.fixture(scope="module")
def docs(spark):
    """21, 8, 1 and 5 rows in four languages, one without a name, with NULLs, an empty text and a repeated row."""
    langs = ["en"] * 21 + ["é"] * 8 + ["Z"] + [None] * 5
    rows = [(i * 3, [f"text {i}", "", None, "ü" * 3000][i % 4], lang, None if i % 5 == 0 else "s", None if i % 6 == 0 else i, "x", "y") for i, lang in enumerate(langs)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.mark.parametrize("levels", [1, 2, 12])  # many small superblocks, or one for each language
def test_manifest_matches_a_plain_tree(docs, levels):
    trees = {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        trees.setdefault(r.lang, []).append(_leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text))
    subroots = {lang: _root(leaves) for lang, leaves in trees.items()}
    root = _root([subroots[lang] for lang in (None, "Z", "en", "é")])
    got = document_manifest(docs.repartition(3), {"n_chars": F.when(F.col("doc_id") == 12, 999).otherwise(F.col("n_chars"))}, levels).collect()
    by_id = {r.doc_id: r for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got:
        d = by_id[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (_leaf(d.doc_id, d.source, d.lang, d.n_chars, d.text), subroots[d.lang], root)
        assert fold(r.leaf, r.turns, r.proof) == root and r.verified == (r.doc_id != 12) == (r.folded == root)


def test_one_row_and_none(docs):
    one = document_manifest(docs.filter("lang = 'Z'")).first()
    assert one.leaf == one.subroot == one.root and one.proof == [] and one.turns == ""
    assert document_manifest(docs.filter("false")).count() == 0
