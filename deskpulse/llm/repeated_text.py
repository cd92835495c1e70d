"""Remove passages that a corpus repeats, byte for byte.

Every byte covered by a 200-byte string that starts in two or more places is
removed. All occurrences of a string share its *anchor*, the smallest hash of
16 bytes within it, so texts are cut into pieces of neighbouring strings with
one anchor and only pieces with equal anchors meet. Pieces that occur twice as
a whole are settled by counting. The others, which equal their likes only in
part, are compared by sorting the strings of all pieces of an anchor, eight bytes at a
time. Only intervals that still hold several strings are looked at again; those
that last for 200 bytes are repeats. All different pieces of one anchor are held
by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored
from deskpulse.llm.words import mix, slices

LENGTH = 200
_ANCHOR = 16
_SHARDS = 4
_SLICE = 1 << 20
_SLOTS, _PIECE_BITS = 1 << 27, 8 * 4096
_M0, _M1 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _loads(data: np.ndarray, order: str) -> np.ndarray:
    """Eight bytes from every position; ``data`` ends with eight spare ones."""
    return np.ndarray(buffer=data, dtype=f"{order}u8", shape=(len(data) - 7,), strides=(1,))


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` neighbours."""
    full = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, dtype=x.dtype)
    full[:len(x)] = x
    rows = full.reshape(-1, width)
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:len(x) - width + 1], np.minimum.accumulate(rows, axis=1).ravel()[width - 1:len(x)])


def pieces(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """``(data, text, start, end, key)``: the joined texts and, for each run of
    200-byte strings with one anchor, its text, place in ``data`` and anchor."""
    data = np.frombuffer(b"".join(texts) + bytes(24), np.uint8)
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    n = int(first[-1])
    if n < LENGTH:
        none = np.zeros(0, np.int64)
        return data, none, none, none, none
    load = _loads(data, "<")
    hashes = mix(load[:n - _ANCHOR + 1] * _M0 + mix(load[8:n - _ANCHOR + 9] * _M1))
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)  # of equal ones, the leftmost
    anchor = (_least(ranked, LENGTH - _ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    inside = text[:n - LENGTH + 1] == text[LENGTH - 1:]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:len(anchor)] != text[:len(anchor) - 1]) | ~inside[:-1]]) & inside
    start = np.flatnonzero(new)
    last = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]]))
    return data, text[start], start, last + LENGTH, hashes[anchor[start]].view(np.int64)


def _refined(load: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings at ``order`` stably, eight bytes at a time. Also returns
    which of them equal a neighbour over their whole length."""
    order, block = order.copy(), np.zeros(len(order), np.int64)
    open_ = np.arange(len(order))
    for depth in range(0, LENGTH, 8):
        symbol, own = load[order[open_] + depth], block[open_]
        place = np.lexsort((symbol, own))
        order[open_], symbol, own = order[open_][place], symbol[place], own[place]
        split = np.concatenate([[True], (own[1:] != own[:-1]) | (symbol[1:] != symbol[:-1])])
        block[open_] = open_[np.maximum.accumulate(np.where(split, np.arange(len(split)), 0))]
        alone = split & np.concatenate([split[1:], [True]])
        open_ = open_[~alone]
        if not len(open_):
            break
    equal = np.zeros(len(order), bool)
    equal[open_] = True
    return order, equal


def repeats(strings: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """``(piece, from, to)``: runs of places in each piece whose 200-byte string occurs again in these pieces."""
    data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    first = np.concatenate([[0], np.cumsum([len(s) for s in strings])])
    counts = np.diff(first) - LENGTH + 1
    piece = np.repeat(np.arange(len(strings)), counts)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + first[piece]
    load = _loads(data, ">").astype(np.uint64)
    shards = [_refined(load, at[piece % _SHARDS == k])[0] for k in range(_SHARDS)]
    order, equal = _refined(load, np.concatenate(shards))
    found = np.zeros(len(data), bool)
    found[order[equal]] = True
    hit = found[at]
    begins = hit & np.concatenate([[True], ~hit[:-1] | (piece[1:] != piece[:-1])])
    ends = hit & np.concatenate([~hit[1:] | (piece[1:] != piece[:-1]), [True]])
    for a, b in zip(np.flatnonzero(begins), np.flatnonzero(ends)):
        yield int(piece[a]), int(at[a] - first[piece[a]]), int(at[b] - first[piece[a]])


def _bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=_SLICE):
        slot, n = np.unique(pieces(_bytes(batch.column(1)))[4] & (_SLOTS - 1), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n)], ["slot", "n"])


def _shared_pieces(wanted):
    """Pieces whose anchor may occur again; a task sends each content once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, sent = np.frombuffer(wanted.value, np.uint8), set()
        for batch in slices(batches, limit=_SLICE):
            texts = _bytes(batch.column(1))
            data, text, start, end, key = pieces(texts)
            slot = key & (_SLOTS - 1)
            keep = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
            text, start, end, key = text[keep], start[keep], end[keep], key[keep]
            raw, contents, strings = data.tobytes(), [], []
            for a, b in zip(start.tolist(), end.tolist()):
                own = raw[a:b]
                content = xxhash.xxh3_64_intdigest(own) - (1 << 63)
                contents.append(content)
                strings.append(None if content in sent else own)
                sent.add(content)
            first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
            place = np.asarray(batch.column(0))[text]
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(start - first[text], pa.int64()), pa.array(end - start, pa.int64()), pa.array(key), pa.array(contents, pa.int64()), pa.array(strings, pa.binary())],
                                             ["place", "start", "size", "key", "content", "string"])

    return run


def _partial_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare pieces sorted by key, as many whole keys at once as a batch holds."""
    held: dict[int, bytes] = {}
    last = None

    def result():
        names = list(held)
        rows = [(names[i], a, b) for i, a, b in repeats(list(held.values()))]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], ["content", "from", "to"])

    size = 0
    for batch in batches:
        for key, content, string in zip(*(c.to_pylist() for c in batch.columns)):
            if key != last and size > _SLICE:
                yield result()
                held.clear()
                size = 0
            last = key
            if content not in held:
                held[content] = string
                size += len(string)
    if held:
        yield result()


def _kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(_bytes(texts), spans.to_pylist()):
        kept, at, removed, runs = [], 0, 0, 0
        for span in sorted(own or [], key=lambda s: s["from"]):
            if span["from"] > at or not runs:
                kept.append(text[at:span["from"]])
                runs += 1
                at = span["from"]
            removed += max(0, span["to"] - at)
            at = max(at, span["to"])
        kept.append(text[at:])
        rows.append({"n_bytes": len(text), "n_removed": removed, "n_spans": runs, "kept": b"".join(kept)})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes) and the bytes ``kept``.

    NULL text counts as empty. Texts shorter than 200 bytes are kept whole.
    Repeated rows are copies of each other and lose what they share."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("place"))
    slots = docs.select("place", "text").mapInArrow(_anchors, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).filter("n > 1")
    found = slots.groupBy(F.expr(f"slot div {_PIECE_BITS}").alias("piece")).agg(F.bitmap_construct_agg(F.col("slot") % _PIECE_BITS).alias("bits")).collect()
    bits = bytearray(_SLOTS // 8)
    for piece, own in found:
        bits[piece * _PIECE_BITS // 8:(piece + 1) * _PIECE_BITS // 8] = own
    wanted = spark.sparkContext.broadcast(bytes(bits))
    shared = stored(docs.select("place", "text").mapInArrow(_shared_pieces(wanted), "place long, start long, size long, key long, content long, string binary"), "shared-pieces")

    contents = stored(shared.groupBy("key", "content").agg(F.count(F.lit(1)).alias("n"), F.first("size").alias("size")), "piece-counts")
    whole = contents.filter("n > 1").select("content", F.lit(0).cast("long").alias("from"), (F.col("size") - LENGTH).alias("to"))
    mixed = contents.groupBy("key").count().filter("count > 1").select("key")
    strings = shared.filter("string is not null").select("key", "content", "string").join(mixed, "key")
    partial = strings.repartition("key").sortWithinPartitions("key").mapInArrow(_partial_repeats, "content long, from long, to long")
    runs = stored(whole.unionByName(partial.join(whole.select("content"), "content", "left_anti")), "repeated-strings")
    spans = shared.select("place", "start", "content").join(runs, "content").select(
        "place", F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to") + LENGTH).alias("to")).alias("span"))
    spans = spans.groupBy("place").agg(F.collect_set("span").alias("spans"))
    _kept.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    keep = F.arrow_udf(_kept, "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    return docs.join(spans, "place", "left").select("doc_id", keep("text", "spans").alias("out")).select("doc_id", "out.*")


def corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats in the ``documents`` table, with a digest of the bytes kept."""
    out = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
