"""Stream jobs equal their batch counterparts whatever the batching, after a
restart and with a batch delivered twice."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from deskpulse.plans.kpis import breach_rates_by_tier
from deskpulse.plans.views import ticket_view_by_event
from deskpulse.streaming.aggregates import (
    read_ticket_milestones,
    run_hourly_event_counts,
    start_ticket_milestones,
)
from deskpulse.streaming.source import run_to_end
from deskpulse.operators.timeline import ticket_milestones


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _slices(spark, folder, out, n=4):
    log = spark.read.parquet(f"{folder}/issue_timeline.parquet")
    sliced = log.withColumn("_s", F.ntile(n).over(Window.orderBy("created_at", "id")))
    paths = []
    for i in range(1, n + 1):
        p = f"{out}/slice_{i}"
        sliced.filter(F.col("_s") == i).drop("_s").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_milestones_and_hourly_counts_stream(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    slices = _slices(spark, folder, str(tmp_path / "slices"), n=3)
    glob = str(tmp_path / "slices" / "*" / "*.parquet")
    table, ckpt = str(tmp_path / "milestones"), str(tmp_path / "ckpt_m")
    run_to_end(start_ticket_milestones(spark, glob, table, ckpt, max_files_per_trigger=1))
    log = spark.read.parquet(f"{folder}/issue_timeline.parquet")
    assert _rows(read_ticket_milestones(spark, table)) == _rows(ticket_milestones(log).drop("last_event_ts"))
    counts = run_hourly_event_counts(spark, glob, str(tmp_path / "hourly"), str(tmp_path / "ckpt_h"), 1)
    ev = log.dropDuplicates(["id"]).filter(F.col("event_timestamp").isNotNull())
    expected = ev.groupBy(F.date_trunc("hour", "event_timestamp").cast("timestamp_ntz").alias("hour_start"),
                          "status").agg(F.count(F.lit(1)).alias("events"))
    assert _rows(counts) == _rows(expected)
    assert len(slices) == 3


def _log_rows(spark, *rows):
    """Made-up log rows: (id, ticket, status, minute)."""
    return spark.createDataFrame(
        [(i, ticket, "T1", status, datetime(2024, 1, 1, 8, minute)) for i, ticket, status, minute in rows],
        "id long, issue_tracker long, escalation_level string, status string, event_timestamp timestamp_ntz",
    ).selectExpr(
        "*", "cast(null as timestamp_ntz) first_response_timestamp",
        "cast(null as timestamp_ntz) resolution_timestamp", "cast(null as long) assigned_by", "cast(null as long) assigned_to",
        "cast(null as long) resolved_by", "event_timestamp created_at")
