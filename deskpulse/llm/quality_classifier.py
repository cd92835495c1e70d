"""Supervised subword embeddings that score the quality of documents.

Words, pairs of words and four-byte pieces have learnt vectors, found by hash. A
document is the average of its words' and its pieces' vectors, and a softmax
layer turns it into a probability. NumPy trains both by stochastic gradient
descent on a bounded sample of labelled documents; every document is scored.

The output is linear in the document vector, so for scoring each vector is
first reduced to its own share of the result, one number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.words import SPACE, Words, mix, slices

TRAINING_ROWS = 6000
BITS = 17  # of each of the two halves of the vector table: words, then pieces
DIMENSIONS = 8
EPOCHS = 12
BATCH = 16
RATE = 4.0
SEED = 5

_PIECE = np.uint32(0x9E3779B1)
_BEFORE, _TWICE = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA5A5A5A5A5A5A5A5)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(words, first_word, pieces, first_piece)``: vector numbers in the
    order of the documents, and where those of each document start. Each word
    is followed by its pair with the word before; all words that repeat the
    one before share one pair. A piece may begin or end with white space but
    not contain it."""
    found = Words(texts)
    word = found.hashes()
    pair = np.zeros_like(word)
    pair[1:] = np.where(word[1:] == word[:-1], _TWICE, mix(word[1:] + word[:-1] * _BEFORE))
    pair[found.first[:-1][found.counts() > 0]] = 0  # the first word of a document follows none
    words = (np.column_stack([word, pair]).ravel() >> np.uint64(64 - BITS)).astype(np.int32)
    n = max(0, len(found.data) - 8 - 3)
    load = np.ndarray(buffer=found.data, dtype="<u4", shape=(n,), strides=(1,))
    space = SPACE[found.data]
    inside = ~(space[1:n + 1] | space[2:n + 2])
    inside &= np.repeat(found.offsets[1:], np.diff(found.offsets))[:n] >= np.arange(n) + 4  # in one document
    at = np.flatnonzero(inside)
    pieces = ((load[at] * _PIECE) >> np.uint32(32 - BITS)).astype(np.int32) + (1 << BITS)
    return words, 2 * found.first, pieces, np.searchsorted(at, found.offsets)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's different features and their weights, which add up to 1."""
    for batch in slices(batches):
        words, first_word, pieces, first_piece = features(batch.column(1))
        ids, weights = [], []
        for i in range(len(batch)):
            w, p = words[first_word[i]:first_word[i + 1]], pieces[first_piece[i]:first_piece[i + 1]]
            kinds = [np.unique(x, return_counts=True) for x in (w, p) if len(x)]
            ids.append(np.concatenate([k for k, _ in kinds]) if kinds else np.zeros(0, np.int32))
            weights.append(np.concatenate([n / n.sum() / 2 for _, n in kinds]).astype(np.float32) if kinds else np.zeros(0, np.float32))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32()))], ["label", "ids", "weights"])


def train(labels: np.ndarray, ids: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """Learn vectors and output layer; return each feature's share of the
    log-odds of label 1, and the constant."""
    rng = np.random.default_rng(SEED)
    vectors = rng.uniform(-1, 1, (DIMENSIONS, 2 << BITS)).astype(np.float32) / DIMENSIONS
    out, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    bias[1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    steps = EPOCHS * -(-len(labels) // BATCH)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for some in np.split(order, range(BATCH, len(order), BATCH)):
            rate = RATE * (1 - step / steps)
            step += 1
            own = np.concatenate([ids[i] for i in some])
            weight = np.concatenate([weights[i] for i in some])
            row = np.repeat(np.arange(len(some)), [len(ids[i]) for i in some])
            hidden = np.stack([np.bincount(row, weights=v[own] * weight, minlength=len(some)) for v in vectors], axis=1)
            logits = hidden @ out + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (np.eye(2)[labels[some]] - odds / odds.sum(axis=1, keepdims=True)).astype(np.float32)
            back = error @ out.T
            out += rate * (hidden.T @ error) / len(some)
            bias += rate * error.mean(axis=0) / 10
            for d in range(DIMENSIONS):
                np.add.at(vectors[d], own, rate * weight * back[row, d])
    return (out[:, 1] - out[:, 0]) @ vectors, float(bias[1] - bias[0])


def _scores(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, constant = model.value

        def means(ids, first):
            sums = np.concatenate([[0.0], np.cumsum(table[ids], dtype=np.float64)])
            return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)

        for batch in slices(batches):
            words, first_word, pieces, first_piece = features(batch.column(1))
            logit = constant + (means(words, first_word) + means(pieces, first_piece)) / 2
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-logit)))], ["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    Labels are learnt from at most ``rows`` documents, drawn by hash from those
    whose ``crc32(doc_id) % 3`` is not 1. NULL and empty texts have no features
    and get the sample's share of good documents. Without labels every score is
    one half."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    sample = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).filter(
        F.col("quality").isin(0, 1) & (remainder != 1)).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    bags = docs.join(F.broadcast(sample), "doc_id").select("quality", "text", "doc_id").orderBy("doc_id").select("quality", "text")
    bags = bags.mapInArrow(_bags, "label int, ids array<int>, weights array<float>").toArrow()
    known = np.asarray(bags.column("label")).astype(np.int64)
    arrays = ([np.asarray(x.values) for x in bags.column(c)] for c in ("ids", "weights"))
    model = train(known, *arrays) if len(known) else (np.zeros(2 << BITS, np.float32), 0.0)
    scored = docs.mapInArrow(_scores(spark.sparkContext.broadcast(model)), "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(remainder == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def corpus_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the ``documents`` table, learnt from the ``labels`` table."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
