"""Numbering over many partitions, where every row must keep its place."""

from pyspark.sql import functions as F

from deskpulse.operators.numbering import number_in_order
from deskpulse.plans.kpis import exact_median


def test_two_million_rows_are_numbered_without_gaps(spark):
    rows = spark.range(2_000_000).select(F.lit("g").alias("g"), F.col("id").alias("value"), F.xxhash64("id").alias("mixed"))
    numbered = number_in_order(rows.repartition(8, "mixed"), "g", "value", "n")
    assert numbered.agg(F.count(F.lit(1)), F.sum((F.col("n") != F.col("value") + 1).cast("long"))).first() == (2_000_000, 0)


def test_median_of_three_million_values(spark):
    values = spark.range(3_000_001).select(F.lit("g").alias("g"), (F.pmod(F.xxhash64("id"), F.lit(1_000_003)) + 0).alias("value"), "id")
    expected = values.agg(F.percentile("value", 0.5)).first()[0]
    (row,) = exact_median(values, "g", "value", "id").collect()
    assert expected in row.asDict().values()
