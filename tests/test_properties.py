"""Laws of the event view on the small copy with nulls and repeats."""

from pyspark.sql import functions as F

from deskpulse.plans import kpis
from deskpulse.plans.views import ticket_view_by_event
from deskpulse.sources.tables import load_ticket_tables


def test_event_view_laws(spark, data_root):
    tables = load_ticket_tables(spark, f"{data_root}/odd")
    view = ticket_view_by_event(tables)
    stats = view.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("ids"),
        F.count_if(F.col("frt_seconds") < 0).alias("negative_frt"),
        F.count_if(F.col("frt_breached").isNull() | F.col("tier_sla_breached").isNull()).alias("null_flags"),
        F.count_if(F.col("resolved_by_name").isNull()).alias("null_names"),
    ).first()
    distinct_ids = tables.issue_timeline.select("id").distinct().count()
    assert stats["rows"] == stats["ids"] == distinct_ids
    assert stats["negative_frt"] == 0 and stats["null_flags"] == 0 and stats["null_names"] == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    tables = load_ticket_tables(spark, f"{data_root}/odd")
    results = []
    for partitions, bucket in (("3", 600), ("11", 3600 * 24)):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        view = ticket_view_by_event(tables, bucket_seconds=bucket)
        results.append(sorted(tuple(r) for r in kpis.breach_rates_by_tier(view).collect()))
        results.append(sorted(tuple(r) for r in view.select("event_id", "frt_seconds", "time_in_tier_seconds",
                                                            "resolution_time_seconds").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[2] and results[1] == results[3]
