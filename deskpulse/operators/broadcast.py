"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      bound_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The bound is checked with a cheap capped count (``limit(max_rows + 1)``)
    before the hint is given; beyond it the DataFrame is returned unchanged
    and the planner falls back to a shuffled join. ``bound_by`` may name a
    cheaper DataFrame with at least as many rows as ``df`` (for a lookup
    built by left-joining a table to unique keys, that table).
    """
    probe = bound_by if bound_by is not None else df
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
