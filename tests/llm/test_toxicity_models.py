"""The language models behind the toxicity scores, against plain Python. Texts are made up for the test."""

import math
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from deskpulse.llm import toxicity
from deskpulse.llm.toxicity import DISCOUNT, _model, _other_pairs, _slice_pairs, _uses, kneser_ney, text_words


def test_probabilities_after_a_context_add_up_to_one():
    n = np.array([3, 1, 0, 0, 2, 5])
    context, general = np.array([0, 0, 0, 1, 1, 1]), np.array([0.2, 0.3, 0.5, 0.5, 0.2, 0.3])
    found, unseen = kneser_ney(n, context, general)
    assert np.allclose(np.bincount(context, weights=found), 1)
    assert math.isclose(found[0], (3 - DISCOUNT) / 4 + 2 * DISCOUNT / 4 * 0.2) and math.isclose(found[2], unseen[2])
    assert np.allclose(kneser_ney(np.zeros(6), context, general)[0], general)  # nothing known: as in general


def _plain_ratio(pairs, context, general, toxic, ordinary):
    """Log-likelihood ratio of each pair, with dictionaries."""
    out = {}
    for pair in pairs:
        logs = []
        for counts in (toxic, ordinary):
            own = {p: n for p, n in counts.items() if context(p) == context(pair)}
            left = DISCOUNT * len(own) * general(pair)
            logs.append(math.log(1 + max(counts[pair] - DISCOUNT, 0) / left) if own else 0.0)
        out[pair] = logs[0] - logs[1]
    return out


def test_models_equal_plain_python(spark):
    rnd = random.Random(5)
    texts = [" ".join(rnd.choices("abcdefgh", weights=range(1, 9), k=rnd.randint(0, 12))) for _ in range(60)] + [None, "", "A b", "a b"]
    labelled = [(int(i % 3 == 0), t) for i, t in enumerate(texts) if i % 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    model = _model(docs, spark.createDataFrame(labelled, "toxic int, text string"))

    def pairs(text):
        words = (text or "").lower().split()
        return set(zip(["", *words], words))

    everywhere = Counter(p for t in texts for p in pairs(t))
    toxic, ordinary = (Counter(p for k, t in labelled if k == kind for p in pairs(t)) for kind in (1, 0))
    known = set(toxic) | set(ordinary)
    vocabulary = {w for p in known for w in p}
    before = Counter(w for _, w in everywhere)
    total = sum(before.values()) + len(vocabulary) + 1

    def single(word):
        return (before[word] + 1) / total

    def shared(pair):
        own = {p: n for p, n in everywhere.items() if p[0] == pair[0]}
        return (max(everywhere[pair] - DISCOUNT, 0) + DISCOUNT * len(own) * single(pair[1])) / sum(own.values())

    after = _plain_ratio(known, lambda p: p[0], shared, toxic, ordinary)
    alone = _plain_ratio({w for _, w in known}, lambda w: 0, single, *(Counter(w for _, w in counts) for counts in (toxic, ordinary)))
    for first, word in known:
        hashed = text_words(pa.array([f"{first} {word}"]))
        got = [float(v[-1]) for v in model.of(hashed[0], hashed[1])]
        assert np.allclose(got, [alone[word], after[first, word]], atol=1e-5), (first, word)


def test_labelled_pairs_are_added_up_within_a_task():
    """However many slices a task reads, it hands on one sum of them and only the other pairs one by one."""
    known, other = pa.array(["red stone river"]), pa.array(["river red"])
    vocabulary = np.unique(np.append(text_words(known)[0], np.uint64(0)))
    labelled = _slice_pairs(known, vocabulary)[0]
    sent = [SimpleNamespace(value=vocabulary), SimpleNamespace(value=labelled)]
    batches = [pa.RecordBatch.from_arrays([texts], ["text"]) for texts in (known, other, known)]
    (part,) = _uses(*sent)(iter(batches))
    assert len(part) == 1
    assert np.frombuffer(part.column(1)[0].as_py(), np.uint32)[:3].tolist() == [2, 2, 2]
    assert [len(b) for b in _other_pairs(*sent)(iter(batches))] == [0, 2, 0]


def test_ratios_do_not_depend_on_the_pairs_taken_at_once(monkeypatch):
    draw = np.random.default_rng(3)
    toxic, ordinary, context = (draw.integers(0, k, 500).astype(np.int32) for k in (4, 3, 40))
    general = draw.random(500).astype(np.float32) + np.float32(0.01)
    whole = toxicity.likelihood_ratios(toxic, ordinary, context, general)
    monkeypatch.setattr(toxicity, "_PAIRS_AT_ONCE", 7)
    assert (toxicity.likelihood_ratios(toxic, ordinary, context, general) == whole).all()
