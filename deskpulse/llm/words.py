"""Vectorised words, word hashes and word shingles of Arrow text columns.

Words are runs of bytes other than space and \\t \\n \\v \\f \\r. All functions
work on one slice of documents at a time, as NumPy arrays over the column's
own UTF-8 buffer, so the cost per word is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
SLICE_BYTES = 4 << 20
_LONG_WORD = 64

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TAIL = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)

# Odd 64-bit multipliers: two finaliser constants and one for each word of a shingle.
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_POSITION = np.random.default_rng(11).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of a slice of documents: runs of bytes that ``space`` does not mark.

    ``start`` and ``end`` are byte positions in ``data``; the words of document
    ``i`` are those numbered ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, space: np.ndarray = SPACE):
        texts = texts.cast(pa.large_string())
        n = len(texts)
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
        lo, hi = int(at[0]), int(at[-1])
        raw = np.frombuffer(data, dtype=np.uint8)[lo:hi] if hi > lo else np.zeros(0, np.uint8)
        self.offsets = at - lo
        if texts.null_count:  # a null may still span bytes of the buffer
            keep = np.repeat(~np.asarray(texts.is_null()), np.diff(self.offsets))
            sizes = np.where(np.asarray(texts.is_null()), 0, np.diff(self.offsets))
            raw, self.offsets = raw[keep], np.concatenate([[0], np.cumsum(sizes)])
        self.data = np.zeros(len(raw) + 8, dtype=np.uint8)  # padded for eight-byte loads
        self.data[:len(raw)] = _LOWER[raw] if lower else raw
        inside = np.zeros(len(raw) + 2, dtype=bool)
        inside[1:-1] = ~space[raw]
        first = np.zeros(len(raw) + 1, dtype=bool)
        first[self.offsets] = True  # words never continue over a document's end
        self.start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
        self.end = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; words of up to eight bytes never collide."""
        size = self.end - self.start
        load = np.ndarray(buffer=self.data, dtype="<u8", shape=(len(self.data) - 7,), strides=(1,))
        h = mix((load[self.start] & _TAIL[np.minimum(size, 8)]) + np.uint64(1)) if len(size) else np.zeros(0, np.uint64)
        left = np.flatnonzero((size > 8) & (size <= _LONG_WORD))
        done = 8
        while len(left):
            part = load[self.start[left] + done] & _TAIL[np.minimum(size[left] - done, 8)]
            h[left] = mix(h[left] * _M1 + part + np.uint64(done))
            done += 8
            left = left[size[left] > done]
        for i in np.flatnonzero(size > _LONG_WORD):
            h[i] = xxhash.xxh3_64_intdigest(self.data[self.start[i]:self.end[i]].tobytes())
        return h

    def shingles(self, hashes: np.ndarray | None = None, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """``(shingle, first)``: a hash of every run of ``words`` words of each
        document, in order, those of document ``i`` being numbered ``first[i]``
        to ``first[i + 1]``. A shorter document has one, of all its words; a
        document without words has none."""
        h = self.hashes() if hashes is None else hashes
        counts = self.counts()
        full = np.zeros(len(h), dtype=np.uint64)
        usable = max(0, len(h) - words + 1)
        for k in range(words):
            full[:usable] += h[k:k + usable] * _POSITION[k]
        size = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(size)])
        take = np.repeat(self.first[:-1] - first[:-1], size) + np.arange(first[-1])
        out = full[take]
        for i in np.flatnonzero((counts > 0) & (counts < words)):
            own = h[self.first[i]:self.first[i + 1]]
            out[first[i]] = (own * _POSITION[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        return mix(out), first


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``limit`` bytes of text,
    or one longer document."""
    for batch in batches:
        sizes = batch.column(text).cast(pa.large_binary())
        at = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset:sizes.offset + len(sizes) + 1] if len(sizes) else []
        i = 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(at, at[i] + limit, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j
