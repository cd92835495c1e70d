"""Ordered look-ahead and look-behind within a key, split by time bucket.

Spark has no as-of join. The usual window answer, ``min(x) over (partition by
key order by ts desc rows unbounded preceding)``, puts every row of a key into
one task, and one ticket may hold a third of the log. Here the order is cut
into fixed time buckets:

1. inside each ``(key, bucket)`` a window computes the running extreme, and a
   grouped aggregate (map-side combined) the bucket's extreme;
2. the bucket extremes, one row per ``(key, bucket)``, go through a window
   over the key ordered by bucket (at most span / width rows per key, a bound
   set by the bucket width, not by the data) that carries the extreme of all
   buckets beyond;
3. a join on ``(key, bucket)`` merges the two.

A hot key is thereby spread over as many tasks as it has buckets, and no step
holds more than one bucket of one key. When the input is already
partitioned by ``(key, bucket)`` (see :func:`bucket_of`) the window of step
1 needs no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.timeutil import whole_seconds

DEFAULT_BUCKET_SECONDS = 3600


def bucket_of(ts, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Index of the fixed time bucket holding ``ts`` (NULL for NULL)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(whole_seconds(col) / F.lit(bucket_seconds)).cast("bigint")


def scan_extreme(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    direction: str = "forward",
    inclusive: bool = True,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    bucket_col: str | None = None,
    summaries_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the extreme of ``value`` over rows of the same ``keys``
    lying beyond each row in ``order``.

    ``direction='forward'`` takes the minimum over rows at or after the row
    (``inclusive``) or strictly after it; ``'backward'`` takes the maximum over
    rows at or before / strictly before it. ``order[0]`` must be a timestamp;
    it defines the buckets, unless ``bucket_col`` names a column that already
    holds :func:`bucket_of` of it. When ``inclusive`` is False the order
    columns must be unique within a key. NULL values of ``value`` are ignored;
    rows whose keys or first order column are NULL get NULL.
    """
    forward = direction == "forward"
    agg = F.min if forward else F.max
    combine = F.least if forward else F.greatest
    bucket = bucket_col or "_scan_bucket"
    within, beyond, summary = "_scan_within", "_scan_beyond", "_scan_summary"

    with_bucket = df if bucket_col else df.withColumn(bucket, bucket_of(order[0], bucket_seconds))
    sort = [F.col(c).desc() if forward else F.col(c).asc() for c in order]
    part = Window.partitionBy(*keys, bucket)
    w_in = part.orderBy(*sort)
    if inclusive:
        w_in = w_in.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w_in = w_in.rowsBetween(Window.unboundedPreceding, -1)
    local = with_bucket.withColumn(within, agg(F.col(value)).over(w_in))

    valid = F.col(order[0]).isNotNull()
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    source = summaries_from if summaries_from is not None else with_bucket
    summaries = source.filter(valid).groupBy(*keys, bucket).agg(agg(F.col(value)).alias(summary))
    w_b = (
        Window.partitionBy(*keys)
        .orderBy(F.col(bucket).desc() if forward else F.col(bucket).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = summaries.select(*keys, bucket, agg(F.col(summary)).over(w_b).alias(beyond))

    joined = local.join(carried, on=[*keys, bucket], how="left")
    result = F.when(valid, combine(F.col(within), F.col(beyond)))
    drop = [within, beyond, summary] + ([] if bucket_col else [bucket])
    return joined.withColumn(out, result).drop(*drop)
