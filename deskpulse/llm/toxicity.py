"""Toxicity scores from class-conditional Kneser-Ney language models.

One model is counted from toxic and one from ordinary documents. Each gives the
probability of a word after the word before it: discounted counts of the pair,
backing off to the number of different words that the class has before the word.
These counts in turn back off to the same numbers over all documents, labelled
or not. Both models share this last part, so rare expressions are smoothed alike
and only differences that labels support remain.

A document is described by the difference of its two log-likelihoods, divided by
its length, and by that of its few most toxic words. Labelled documents that the
models have not seen turn these into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored
from deskpulse.llm.words import Words, mix, slices

MOST_TOXIC = (1, 2, 3, 5)  # words
DISCOUNT = 0.75
TOXIC_FROM = 0.3
#: Labelled documents, and bytes of their text, that each model is counted from.
LABELLED_ROWS, LABELLED_BYTES = 15_000, 48 << 20
#: Labelled documents that the probabilities are fitted to.
CALIBRATION_ROWS = 50_000

#: Characters of scripts that put no spaces between words are words of their own; punctuation separates.
_APART = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])|[^\x00-\x7F\p{L}\p{N}\p{M}]"
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32
_BEFORE = np.uint64(0xD6E8FEB86659FD93)
#: Numbers in a row when the uses of words and pairs are added up.
_PART = 1024
#: Labelled pairs that the models are computed for at once.
_PAIRS_AT_ONCE = 1 << 18
_FEATURES = [f"{kind}_{part}" for kind in ("words", "pairs") for part in ("all", *MOST_TOXIC)]


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(word, before, first)``: a hash of each word without case, that of the
    word before it in its document (0 for none), and where each document starts."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    texts = pc.if_else(pc.equal(pc.binary_length(texts), pc.utf8_length(texts)), texts, pc.replace_substring_regex(texts, _APART, r" \1 "))
    _, offsets, data = texts.buffers()
    plain = _PLAIN[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
    found = Words(pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(plain), None, 0, texts.offset))
    word = found.hashes()
    before = np.zeros_like(word)
    before[1:] = word[:-1]
    before[found.first[:-1][found.counts() > 0]] = 0
    return word, before, found.first


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text=0):
        word, before, _ = text_words(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(np.union1d(word, np.zeros(1, np.uint64)).view(np.int64))], ["word"])  # 0 comes before a first word


def _find(wanted: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The number of each value in a sorted table, or the table's length."""
    different, back = np.unique(wanted, return_inverse=True)
    at = np.searchsorted(table, different)
    at[np.append(table, np.uint64(0))[np.minimum(at, len(table))] != different] = len(table)
    at[different > (table[-1] if len(table) else 0)] = len(table)
    return at[back]


def _packed(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (word.astype(np.int64) << 32) | before


def _slice_pairs(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a vocabulary's words in some texts and how many documents
    hold each; a pair is one number, 32 bits for each word. Any other word has the
    last number. A document counts once, so that a text which repeats itself does
    not outweigh the others."""
    word, before, first = text_words(texts)
    pair = _packed(_find(word, vocabulary), _find(before, vocabulary))
    document = np.repeat(np.arange(1, len(texts) + 1, dtype=np.uint64), np.diff(first))
    own = np.unique(mix(mix(pair.view(np.uint64)) + document * _BEFORE), return_index=True)[1]
    return np.unique(pair[own], return_counts=True)


def _pairs(vocabulary):
    """How many documents of a slice hold each pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=0):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _slice_pairs(batch.column(0), vocabulary.value)], ["pair", "n"])

    return run


def _known(pair: np.ndarray, labelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each pair stands among the labelled ones, and whether it is one."""
    at = np.searchsorted(labelled, pair)
    return at, np.append(labelled, -1)[at] == pair


def _uses(vocabulary, labelled):
    """The uses of each labelled pair, then those of each word before another, in
    all documents of a task: one long row of numbers, cut into parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, words = len(labelled.value), len(vocabulary.value) + 1
        uses = np.zeros(-(-(pairs + words) // _PART) * _PART, np.uint32)
        for batch in slices(batches, text=0):
            pair, n = _slice_pairs(batch.column(0), vocabulary.value)
            at, known = _known(pair, labelled.value)
            uses[at[known]] += n[known].astype(np.uint32)
            uses[pairs:pairs + words] += np.bincount(pair & 0xFFFFFFFF, weights=n, minlength=words).astype(np.uint32)
        parts = uses.reshape(-1, _PART)
        some = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([parts[i].tobytes() for i in some], pa.binary())], ["part", "uses"])

    return run


def _added(parts: pa.Table) -> pa.Table:
    """The sum of one part over all tasks."""
    total = sum(np.frombuffer(own.as_py(), np.uint32).astype(np.int64) for own in parts.column("uses"))
    return pa.table({"part": parts.column("part")[:1], "uses": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def _other_pairs(vocabulary, labelled):
    """The pairs of a slice that no labelled document has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=0):
            word, before, _ = text_words(batch.column(0))
            pair = np.unique(_packed(_find(word, vocabulary.value), _find(before, vocabulary.value)))
            yield pa.RecordBatch.from_arrays([pa.array(pair[~_known(pair, labelled.value)[1]])], ["pair"])

    return run


_WORD, _CONTEXT = range(2)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From different pairs: the number of them for each word and for each word before another."""
    for batch in batches:
        pair = np.asarray(batch.column(0))
        for kind, number in ((_WORD, pair >> 32), (_CONTEXT, pair & 0xFFFFFFFF)):
            own, different = np.unique(number, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), kind, np.int32)), pa.array(own), pa.array(different)], ["kind", "number", "different"])


def _parts(n: int) -> Iterator[slice]:
    return (slice(i, i + _PAIRS_AT_ONCE) for i in range(0, n, _PAIRS_AT_ONCE))


def _contexts(n: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of each context that its discounts leave to the general model, and its uses."""
    uses, different = np.zeros((2, int(context.max(initial=-1)) + 1))
    for part in _parts(len(n)):
        for total, weights in ((uses, n[part]), (different, n[part] > 0)):
            total += np.bincount(context[part], weights=weights, minlength=len(total))
    uses, different = uses.astype(np.float32), different.astype(np.float32)
    return np.where(uses > 0, DISCOUNT * different / np.maximum(uses, 1), np.float32(1)), uses


def kneser_ney(n: np.ndarray, context: np.ndarray, general: np.ndarray, contexts: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of words after their contexts: counts ``n`` less a
    discount, which is handed on in proportion to the ``general`` probabilities.

    ``context`` numbers the context of each count. If these are only a part of
    all counts, ``contexts`` describes the contexts over all. Also returns what
    each word would get had it never been seen there."""
    left, uses = contexts or _contexts(n, context)
    unseen = left[context] * general
    found = np.maximum(n - np.float32(DISCOUNT), 0) / np.maximum(uses, 1)[context]
    found += unseen
    return found, unseen


@dataclass(frozen=True)
class Ratios:
    """Log-likelihoods of the toxic model minus those of the ordinary one, for
    sorted hashes of words and sorted pairs of their numbers; 0 for those that neither has seen."""

    words: np.ndarray
    alone: np.ndarray
    pairs: np.ndarray
    after: np.ndarray

    def of(self, word: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word of a text: alone, and after the word before it."""
        word, before = _find(word, self.words), _find(before, self.words)
        at = np.minimum(np.searchsorted(self.pairs, _packed(word, before)), max(len(self.pairs) - 1, 0))
        known = np.append(self.pairs, -1)[at] == _packed(word, before)
        return np.append(self.alone, 0)[word], np.where(known, np.append(self.after, 0)[at], 0)


def _features(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            word, before, first = text_words(batch.column(1))
            size = np.diff(first)
            document = np.repeat(np.arange(len(size)), size)
            columns = []
            for ratio in model.value.of(word, before):
                sums = np.concatenate([[0.0], np.cumsum(ratio[np.lexsort((-ratio, document))])])  # the most toxic first
                for n in (None, *MOST_TOXIC):
                    used = size if n is None else np.minimum(size, n)
                    columns.append(pa.array((sums[first[:-1] + used] - sums[first[:-1]]) / np.maximum(used, 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *_FEATURES])

    return run


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * len(x) * np.eye(len(w)) / 100 + 1e-9 * np.eye(len(w)), x.T @ (y - p) - penalty * len(x) / 100 * w)
        w += step
    return w


def likelihood_ratios(toxic: np.ndarray, ordinary: np.ndarray, context: np.ndarray, general: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word after its context in the toxic class minus
    that in the ordinary one, each measured against that of an unseen word.
    What a model leaves to unseen words depends on how many documents its class
    has, not on the text, and would otherwise speak for the smaller class."""
    out = np.zeros(len(general), np.float32)
    for sign, n in ((1, toxic), (-1, ordinary)):
        contexts = _contexts(n, context)
        for part in _parts(len(n)):
            found, unseen = kneser_ney(n[part], context[part], general[part], contexts)
            found /= unseen
            out[part] += sign * np.log(found, out=found)
    return out


def _model(docs: DataFrame, known: DataFrame) -> Ratios:
    """Both models, counted from ``known`` and smoothed over ``docs``."""
    context = docs.sparkSession.sparkContext
    words = np.sort(np.asarray(known.select("text").mapInArrow(_vocabulary, "word long").distinct().toArrow().column("word")).view(np.uint64))
    vocabulary = context.broadcast(words)
    counts = [known.filter(F.col("toxic") == k).select("text").mapInArrow(_pairs(vocabulary), "pair long, n long").withColumn("toxic", F.lit(k)) for k in (0, 1)]
    counted = counts[0].unionByName(counts[1]).groupBy("pair").agg(*[
        F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).cast("int").alias(name) for k, name in enumerate(("ordinary", "toxic"))]).orderBy("pair").toArrow()
    labelled, toxic, ordinary = (np.asarray(counted.column(c)) for c in ("pair", "toxic", "ordinary"))
    del counted  # millions of rows, as are the arrays
    pa.default_memory_pool().release_unused()
    wanted = context.broadcast(labelled)
    # Labelled pairs are the frequent ones. Each task adds up its own, so only the others are dealt out one by one.
    texts, size = docs.select("text"), len(words) + 1
    parts = texts.mapInArrow(_uses(vocabulary, wanted), "part int, uses binary").groupBy("part").applyInArrow(_added, "part int, uses binary").toArrow()
    uses = np.zeros((-(-(len(labelled) + size) // _PART), _PART), np.float32)
    for part, own in zip(parts.column("part").to_pylist(), parts.column("uses")):
        uses[part] = np.frombuffer(own.as_py(), np.float32)
    uses = uses.ravel()
    del parts
    others = texts.mapInArrow(_other_pairs(vocabulary, wanted), "pair long").distinct().mapInArrow(
        _neighbours, "kind int, number long, different long").groupBy("kind", "number").agg(F.sum("different").alias("different")).select(
        F.col("kind").cast("tinyint"), F.col("number").cast("int"), F.col("different").cast("int")).toArrow()
    vocabulary.destroy()
    wanted.destroy()
    word, before = (labelled >> 32).astype(np.int32), labelled.astype(np.int32)

    def neighbours(kind: int, labelled_words: np.ndarray) -> np.ndarray:
        out, own = np.bincount(labelled_words, minlength=size), np.asarray(others.column("kind")) == kind
        out[np.asarray(others.column("number"))[own]] += np.asarray(others.column("different"))[own]
        return out.astype(np.float32)

    # The shared part: a Kneser-Ney model of all documents, for the labelled pairs.
    single = neighbours(_WORD, word) + 1
    single /= single.sum()
    different = np.maximum(neighbours(_CONTEXT, before), 1)
    shared, all_uses = uses[:len(labelled)], np.maximum(uses[len(labelled):len(labelled) + size], 1)
    for part in _parts(len(labelled)):
        own = np.maximum(shared[part] - np.float32(DISCOUNT), 0)
        own += np.float32(DISCOUNT) * different[before[part]] * single[word[part]]
        shared[part] = own / all_uses[before[part]]
    preceding = [np.bincount(word[n > 0], minlength=len(words)) for n in (toxic, ordinary)]
    del others, word
    pa.default_memory_pool().release_unused()

    alone = likelihood_ratios(*preceding, np.zeros(len(words), np.int64), single[:-1])
    return Ratios(words, alone, labelled, likelihood_ratios(toxic, ordinary, before, shared))


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``toxic`` and ``text`` of the documents that the models are counted from:
    whole texts in random order, as many of each class as its limits allow. A
    text longer than a hundredth of the limit is left out."""
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    rows = [labels.filter(F.col("toxic") == k).orderBy(*order).limit(LABELLED_ROWS) for k in (0, 1)]
    drawn = docs.join(F.broadcast(rows[0].unionByName(rows[1])), "doc_id")
    sizes = drawn.groupBy("doc_id", "toxic").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size")).filter(F.col("size") <= LABELLED_BYTES // 100)
    total = F.sum("size").over(Window.partitionBy("toxic").orderBy(*order))  # over LABELLED_ROWS small rows at most
    kept = sizes.withColumn("total", total).filter(F.col("total") <= LABELLED_BYTES).select("doc_id")
    return drawn.join(F.broadcast(kept), "doc_id").select("toxic", "text")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    Labels are learnt from documents whose ``crc32(doc_id) % 4`` is not 2: the
    models from remainders 0 and 1, within the limits ``LABELLED_ROWS`` and
    ``LABELLED_BYTES``, the probabilities from remainder 3. NULL text counts as
    empty and gets the score of an empty text. Unlabelled rows and NULL labels
    count towards the shared part only. Without both kinds of
    labels every score is the share of toxic labels, or 0 without labels."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)").dropDuplicates(["doc_id"])
    known = stored(_sample(docs, labels.filter(remainder.isin(0, 1))), "labelled-texts")
    table = spark.sparkContext.broadcast(_model(docs, known))
    features = stored(docs.mapInArrow(_features(table), "doc_id long, " + ", ".join(f"{f} double" for f in _FEATURES)), "toxicity-features")

    seen = features.join(labels.filter(remainder == 3), "doc_id").orderBy(F.xxhash64("doc_id")).limit(CALIBRATION_ROWS).toPandas()
    weights = np.zeros(len(_FEATURES) + 1)
    if seen["toxic"].nunique() == 2:
        weights = fit_logistic(seen[_FEATURES].to_numpy(), seen["toxic"].to_numpy())
    else:
        weights[-1] = 30.0 if seen["toxic"].any() else -30.0
    logit = sum((F.col(f) * float(w) for f, w in zip(_FEATURES, weights)), F.lit(float(weights[-1])))
    scored = features.withColumn("score", 1 / (1 + F.exp(-logit)))
    return scored.select("doc_id", F.coalesce(remainder == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), *_FEATURES)


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learnt from the ``labels`` table."""
    return toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
