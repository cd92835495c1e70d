"""Distributed dense numbering in a global order.

``row_number()`` over an unpartitioned window moves every row to one task. To
number millions of values, the rows are range-partitioned on (group, order),
sorted within each partition and indexed with ``monotonically_increasing_id``
(partition id in the upper bits, position in the lower 33 bits). A small
table of per-(partition, group) block sizes - at most partitions x groups
rows, a bound independent of the data - gives each block its offset, and a
broadcast join adds it. The indexed rows are stored before both uses: planned
twice, they would be partitioned twice, at different bounds. The order columns must be unique within a group so
that the numbering is deterministic and a recomputed task gives the same
numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import materialize

_LOW_BITS = (1 << 33) - 1


def number_in_order(df: DataFrame, group: str, order: str, out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... within each ``group`` in ascending ``order``."""
    ranged = df.repartitionByRange(F.col(group).asc_nulls_first(), F.col(order).asc_nulls_first())
    ranged = ranged.sortWithinPartitions(F.col(group).asc_nulls_first(), F.col(order).asc_nulls_first())
    indexed = ranged.withColumn("_mid", F.monotonically_increasing_id()).withColumns({
        "_pid": F.shiftright(F.col("_mid"), 33),
        "_pos": F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)),
    })
    indexed = materialize(indexed)
    blocks = indexed.groupBy("_pid", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    blocks = F.broadcast(blocks.select("_pid", F.col(group).alias("_g"), "_before", "_start"))
    joined = indexed.join(
        blocks, (indexed["_pid"] == blocks["_pid"]) & indexed[group].eqNullSafe(blocks["_g"]), "inner"
    )
    return joined.withColumn(
        out, (F.col("_before") + F.col("_pos") - F.col("_start") + F.lit(1)).cast("bigint")
    ).drop("_mid", "_pid", "_pos", "_before", "_start", "_g")
