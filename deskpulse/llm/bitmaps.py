"""Bitmaps of fixed size that tell tasks which rows are wanted.

They only save work: when many entries fill them, more rows pass, and the exact
join or count that follows gives the same result.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_PIECE_BITS = 8 * 4096


def slot(key: str | Column) -> Column:
    """The bit of a 64-bit key: its lowest 26 bits."""
    return F.pmod(key, F.lit(BITS))


def wanted_slots(slots: DataFrame) -> Broadcast:
    """A bitmap of the values in column ``slot``, sent to all executors (8 MB)."""
    pieces = slots.groupBy(F.expr(f"slot div {_PIECE_BITS}").alias("piece")).agg(F.bitmap_construct_agg(F.col("slot") % _PIECE_BITS).alias("bits")).collect()
    bits = bytearray(BITS // 8)
    for piece, own in pieces:
        bits[piece * _PIECE_BITS // 8:(piece + 1) * _PIECE_BITS // 8] = own
    return slots.sparkSession.sparkContext.broadcast(bytes(bits))


def is_wanted(wanted: Broadcast, slots: np.ndarray) -> np.ndarray:
    bits = np.frombuffer(wanted.value, np.uint8)
    slots = slots.astype(np.int64) & (BITS - 1)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
