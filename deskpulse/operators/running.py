"""Running totals along time within a key, split by time bucket.

``sum(x) over (partition by key order by ts)`` puts every row of a key into one
task, and a support tier may hold a third of the log. Here each task sums one
time bucket of a key, and the totals of the buckets before it, one row per
bucket, are added afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.asof import DEFAULT_BUCKET_SECONDS, bucket_of


def running_total(df: DataFrame, key: str, order: str, value: str, out: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``key`` up
    to and including each row's ``order`` timestamp. Neither may be NULL."""
    bucket, within, before = "_bucket", "_within", "_before"
    rows = df.withColumn(bucket, bucket_of(order, bucket_seconds))
    in_bucket = Window.partitionBy(key, bucket).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, bucket).agg(F.sum(value).alias("_total")).select(
        key, bucket, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias(before))
    return rows.withColumn(within, F.sum(value).over(in_bucket)).join(totals, [key, bucket]).withColumn(
        out, F.col(within) + F.col(before)).drop(bucket, within, before)
