"""Both near-duplicate operators against all pairs. All texts are made up for the tests."""

import random
import re

import pytest

from deskpulse.llm import grouping, minhash, ngram_join
from deskpulse.llm.components import star_components

SCHEMA = "doc_id long, text string, node string, component_id string, n string"
OPERATORS = [(ngram_join.near_duplicate_groups, 5, 75), (minhash.minhash_groups, 3, 85)]


def _edited(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rnd.randrange(len(words))
        words[at:at + 1] = rnd.choice([[], [f"new{rnd.randrange(40)}"], [words[at], "and"]])
    return " ".join(words)


def _rows():
    """Two families of copies with 0 to 12 edits, exact and repeated ones, short and empty texts."""
    rnd = random.Random(7)
    texts = []
    for size, copies in ((120, 250), (60, 40)):
        base = [f"w{rnd.randrange(400)}" for _ in range(size)]
        texts += [_edited(rnd, base, rnd.randrange(13)) for _ in range(copies)] + [" ".join(base)] * 3
    texts += ["", None, " \n\t ", "one", "ONE", "one two", "a\x0bb c d e", "x" * 5000, "long " * 20_000, " ".join(f"é{i % 700}" for i in range(9000))]
    rows = [(i, t, "a", None, "b") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[-1]]


def _all_pairs(rows, words, per_cent):
    sets = {}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= per_cent * len(sets[a] | sets[b]):
                lo, hi = sorted((top(a), top(b)))
                group[hi] = lo
    return sorted((r[0], len(sets[r[0]]), top(r[0])) for r in rows)


@pytest.mark.parametrize(("groups", "words", "per_cent"), OPERATORS)
def test_groups_match_all_pairs(spark, groups, words, per_cent):
    rows = _rows()
    got = groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(tuple(r) for r in got) == _all_pairs(rows, words, per_cent)


@pytest.mark.parametrize("groups", [o[0] for o in OPERATORS])
def test_rows_without_an_id_and_empty_tables(spark, groups):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, None), (4, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(str, (tuple(r) for r in groups(docs).collect()))) in (["(4, 2, 4)", "(None, 0, None)", "(None, 2, 4)"], ["(4, 4, 4)", "(None, 0, None)", "(None, 4, 4)"])
    assert groups(docs.filter("false")).count() == 0


def test_compared_pairs_grow_with_copies_not_with_their_square(spark, monkeypatch):
    """Twice the copies bring about twice the pairs."""
    counts = []
    stored = grouping.stored

    def counting(df, name):
        out = stored(df, name)
        counts[-1] += out.count() if name == "pairs" else 0
        return out

    monkeypatch.setattr(grouping, "stored", counting)
    rnd = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    for copies in (200, 400):
        counts.append(0)
        rows = [(i, _edited(rnd, base, rnd.randrange(6))) for i in range(copies)]
        assert {r.component_id for r in ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}
    assert counts[1] < 2.8 * counts[0]


def test_components_of_chains_and_stars(spark):
    rnd = random.Random(1)
    names = rnd.sample(range(10_000), 300)
    edges = list(zip(names[:100], names[1:100])) + [(names[100], n) for n in names[101:200]] + [(5, 5), edge := (names[200], names[201]), edge]
    got = {r.node: r.component for r in star_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {}
    for part in (names[:100], names[100:200], names[200:202]):
        expected |= {n: min(part) for n in part if n != min(part)}
    assert got == expected
