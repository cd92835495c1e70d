"""Corpus operators against brute force and on odd rows. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from deskpulse.llm import (
    conversations, decontamination, mixing, ngram_join, personal_data, quality_classifier, quality_rules, repeated_text, token_files, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, shards string, score string, words string"


def _prose(seed, words=120):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(["river", "of", "the", "stone", "and", "light", "walks", "under", "seven", "old", "bridges"]) + rnd.choice(["", "", "s", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, NULLs, empty and long texts, repeated rows, and columns named like results."""
    base = _prose(1)
    texts = [base, base, base.replace("river", "lake", 1), "", None, " \n\t ", "one two", "ONE two", _prose(2, 30_000), _prose(3), "é" * 300, "x" * 5000]
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (99, _prose(3) + " " + base, None, "s1", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(12)] + [(3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs):
    got = ngram_join.near_duplicate_groups(docs).collect()
    rows = docs.collect()
    sets = {}
    for r in rows:
        w = _words((r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted((r.doc_id, len(sets[r.doc_id]), group[r.doc_id]) for r in rows)


def test_repeated_passages_match_all_windows(docs):
    got = {(r.doc_id, r.n_removed, bytes(r.kept)) for r in repeated_text.without_repeats(docs).collect()}
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = {}
    for _, t in texts:
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    expected = set()
    for doc_id, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected.add((doc_id, int(gone.sum()), np.frombuffer(t, np.uint8)[~gone].tobytes()))
    assert got == expected


def test_quality_measures(docs):
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for r in docs.collect():
        w = _words(r.text)
        grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        twice = {g for g in grams if grams.count(g) > 1} if len(w) < 1000 else None
        assert (got[r.doc_id].n_words, got[r.doc_id].word_chars) == (len(w), sum(map(len, w)))
        if twice is not None:
            assert got[r.doc_id].n_repeat_words == len({i + k for i, g in enumerate(grams) if g in twice for k in range(3)})
    assert not got[3].kept and not got[4].kept


def test_noise_is_rejected_in_small_languages_too(spark):
    rows = [(i, _prose(i), "en") for i in range(3000)] + [(5000 + i, _prose(i).translate(str.maketrans("aeiorst", "аеіоґст")), "xx") for i in range(20)]
    rows += [(9000, "## $$ %% && ** || " * 3 + " ".join(f"#{i}$%&*|" for i in range(60)), "xx")]  # made-up noise
    kept = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)).collect()}
    assert not kept[9000] and all(kept[5000 + i] for i in range(20))


def test_short_word_lists_are_rejected(spark):
    rows = [(i, _prose(i, 60), "en") for i in range(200)] + [(900, " ".join(f"keyword{chr(97 + i % 26)}{i}" for i in range(60)), "en")]  # made-up list
    kept = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept[900] and sum(kept.values()) == 200


def test_personal_data_is_found_and_redacted(spark):
    text = "é a@b.cc_d@e.fg call +1 (202) 555-0100, card 4111 1111 1111 1111, 10.0.0.300 10.0.0.3 IBAN GB82 WEST 1234 5698 7654 32"  # made-up values
    kinds = [(s["kind"], text[s["start"]:s["end"]]) for s in personal_data.find_spans(text)]
    assert kinds[:5] == [("email", "a@b.cc"), ("email", "_d@e.fg"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0100")]
    assert kinds[5] == ("iban", "GB82 WEST 1234 5698 7654 32")
    assert personal_data.redact_text("to a@b.cc now") == "to [EMAIL] now"
    assert personal_data.find_spans("1" * 200_000 + "a" * 200_000) == [] and personal_data.redact_text(None) is None


def test_account_numbers_end_before_the_next_word():
    for number, after in (("ES91 2100 0418 4502 0005 1332", " BIC"), ("AT611904300234573201", " EUR 50"), ("NO93 8601 1117 947", " KR")):  # published sample numbers
        assert personal_data.redact_text(number + after) == "[IBAN]" + after
    two = "DE89370400440532013000 GB82WEST12345698765432"  # published sample numbers
    assert personal_data.redact_text(two) == "[IBAN] [IBAN]"
    assert personal_data.redact_text("AT61 GB82 WEST 1234 5698 7654 32") == "AT61 [IBAN]"


def test_items_cut_short_are_found(spark):
    item = [f"w{i}" for i in range(59)]
    rows = [(n, " ".join(item[:n])) for n in (59, 55, 46, 45, 44, 20)]  # 55 shingles in the item, 42 needed
    got = decontamination.quoted_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: (round(r.similarity, 6), r.n_shingles) for r in got.collect()} == {n: (round((n - 4) / 55, 6), n - 4) for n in (59, 55, 46)}


def test_quoted_items_are_found(spark, docs):
    items = spark.createDataFrame([(1, _prose(3)[:200].rsplit(" ", 1)[0]), (2, _prose(50, 40)), (3, None), (4, ""), (5, "one two")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.quoted_items(docs, items).collect()} == {(9, 1), (99, 1), (6, 5), (7, 5)}


def test_mix_meets_targets_and_repeats(docs):
    first = sorted(map(str, mixing.mix_plan(docs).collect()))
    assert first == sorted(map(str, mixing.mix_plan(docs.repartition(5)).collect())) and len(first) == docs.count()
    assert all(r.taken <= 2 * r.size for r in mixing.mix_plan(docs).collect())
    assert mixing.targets([100, 100, 1000], [5, 2, 1]) == [200.0, 200.0, 1400.0]


def test_classifiers_score_every_row(docs, labels):
    for scored in (toxicity.toxicity_scores(docs, labels), quality_classifier.quality_scores(docs, labels)):
        rows = scored.collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_toxic_words_of_any_script_are_told_apart(spark):
    rnd = random.Random(4)
    for toxic, other, gap in (("бгвад", "ежзде", " "), ("丁丂", "丅丆", "")):  # made-up words, close in their bytes
        rows = [(i, gap.join([*rnd.choices("абвгдежз" if gap else "七万丈三上下", k=30), toxic if i % 2 else other, "а" if gap else "七"])) for i in range(400)]
        scored = toxicity.toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int"))
        held = [r for r in scored.collect() if r.held_out]
        assert len(held) > 50 and all(r.predicted == r.doc_id % 2 for r in held)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in quality_classifier.corpus_quality_scores(spark, folder).collect() if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id].quality for r in held) >= 0.9 * len(held)
    held = [r for r in toxicity.corpus_toxicity(spark, folder).collect() if r.held_out and r.doc_id in truth]
    toxic, other = ([r.score for r in held if truth[r.doc_id].toxic == k] for k in (1, 0))
    assert sum(a > b for a in toxic for b in other) >= 0.7 * len(toxic) * len(other)


def test_only_maximal_conversations_are_rendered(spark):
    turns = [("user", "hi"), ("bot", "hello"), ("user", "bye")]  # made-up turns
    rows = [(c, i, *t) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for i, t in enumerate(turns[:n])]
    rows += [(5, 0, "user", "hi"), (5, 1, None, None), (3, 0, "user", "hi"), (None, 0, "user", "x"), (6, None, "user", "x")]
    got = conversations.rendered_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns) for r in got} == {(3, 3), (5, 2)}
    assert [r.text for r in got if r.conv_id == 3] == ["<|user|>\nhi\n<|end|>\n<|bot|>\nhello\n<|end|>\n<|user|>\nbye\n<|end|>\n"]


def test_token_counts_over_block_edges(spark, tmp_path, monkeypatch):
    size = token_files.BLOCK_TOKENS
    counts = [3, 0, 2 * size + 5, 7, size - 20]
    ids = np.concatenate([np.append(np.ones(n), 9) for n in counts] + [np.ones(4)]).astype("<u2")
    ids.tofile(tmp_path / "a.bin")
    files = spark.createDataFrame([(f"file://{tmp_path}/a.bin", 2 * len(ids)), (None, 0), (f"file://{tmp_path}/none", 0)], "path string, bytes long")
    got = sorted((r.document, r.n_tokens, r.ended) for r in token_files.document_token_counts(files, 9).collect())
    assert got == [(i, n, True) for i, n in enumerate(counts)] + [(5, 4, False)]


def test_empty_tables(spark, docs, labels):
    none, no_labels = docs.filter("false"), labels.filter("false")
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (ngram_join.near_duplicate_groups(none), repeated_text.without_repeats(none), quality_rules.quality_verdicts(none), personal_data.span_report(none),
                mixing.mix_plan(none), mixing.mixed(none), decontamination.quoted_items(docs, items), toxicity.toxicity_scores(none, no_labels), quality_classifier.quality_scores(none, no_labels)):
        assert out.count() == 0
