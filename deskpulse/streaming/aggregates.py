"""Continuously maintained aggregates over the streaming status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.status import WAIT_STATUSES, is_response, is_wait
from deskpulse.plans.kpis import breach_rates_by_tier
from deskpulse.plans.views import log_of_waits, wait_breaches
from deskpulse.sources.tables import TicketTables
from deskpulse.streaming.batches import read_batches, write_batch
from deskpulse.streaming.refresh import current_view, start_view_refresh
from deskpulse.streaming.source import read_log_stream, run_to_end, start_stateful


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


# --- events per hour and status ---------------------------------------------------

def hourly_event_counts_stream(log: DataFrame) -> DataFrame:
    """Distinct log ids per hour of event time and status.

    Copies of a row are dropped with streaming de-duplication on ``id``; the
    count per (hour, status) is a stateful streaming aggregate. No watermark
    is set: rows are never dropped for lateness, so the id state grows with
    the log (on local disk and in the checkpoint).
    """
    rows = log.filter(F.col("event_timestamp").isNotNull()).dropDuplicates(["id"])
    ts = F.col("event_timestamp")
    hour_start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    return rows.groupBy(hour_start.alias("hour_start"), "status").agg(F.count(F.lit(1)).alias("events"))


def start_hourly_event_counts(spark: SparkSession, log_path: str, table: str, checkpoint: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None):
    """Maintain the hourly counts: every batch stores the complete result
    (one row per hour and status) once under its batch id; readers take the
    latest batch."""
    counts = hourly_event_counts_stream(read_log_stream(spark, log_path, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_stateful(spark, _trigger(writer, available_now))


# --- ticket milestones -------------------------------------------------------------

def milestones_stream(log: DataFrame) -> DataFrame:
    """First OPEN, last RESOLVED and last CLOSED per ticket, as a stateful
    streaming aggregate (repeated rows cannot change a minimum or maximum)."""
    return log.filter(F.col("issue_tracker").isNotNull()).groupBy("issue_tracker").agg(
        F.min(F.when(F.col("status") == "OPEN", F.col("event_timestamp"))).alias("open_time"),
        F.max(F.when(F.col("status") == "RESOLVED", F.col("event_timestamp"))).alias("resolved_time"),
        F.max(F.when(F.col("status") == "CLOSED", F.col("event_timestamp"))).alias("closed_time"),
    )


def start_ticket_milestones(spark: SparkSession, log_path: str, table: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None):
    """Upsert changed tickets: each batch stores the tickets whose milestones
    it changed once under its batch id (update output mode), so replays are
    harmless; readers take each ticket's latest row."""
    agg = milestones_stream(read_log_stream(spark, log_path, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    writer = agg.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_stateful(spark, _trigger(writer, available_now))


def read_ticket_milestones(spark: SparkSession, table: str) -> DataFrame:
    """The stored milestones: each ticket's row from its latest update."""
    milestones = ["open_time", "resolved_time", "closed_time"]
    latest = read_batches(spark, table).groupBy("issue_tracker").agg(F.max(F.struct("batch", *milestones)).alias("_latest"))
    return latest.select("issue_tracker", *[f"_latest.{m}" for m in milestones])


# --- open waits -------------------------------------------------------------------------

def _unanswered(waits: DataFrame, answers: DataFrame) -> DataFrame:
    """A wait is open unless its ticket and tier have a response at or after it,
    so only their latest response matters. Waits without a ticket, tier or time stay open."""
    found = waits.join(answers, ["issue_tracker", "escalation_level"], "left")
    return found.filter(F.coalesce(F.col("event_timestamp") > F.col("answered"), F.lit(True))).drop("answered")


def _latest(responses: DataFrame) -> DataFrame:
    return responses.groupBy("issue_tracker", "escalation_level").agg(F.max("event_timestamp").alias("answered"))


def start_open_waits(spark: SparkSession, log_path: str, table: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the waits that their own batch leaves open, and each batch's latest
    response per ticket and tier (rows without an ``event_id``), which may
    answer waits of any other batch. No batch reads an earlier one again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("id").alias("event_id"), "issue_tracker", "escalation_level", "status", "event_timestamp")
        answers = _latest(rows.filter(is_response("status")))
        still_open = _unanswered(rows.filter(is_wait("status")).drop("status"), answers)
        write_batch(still_open.unionByName(answers.withColumnRenamed("answered", "event_timestamp"), allowMissingColumns=True), table, batch_id)

    writer = read_log_stream(spark, log_path, max_files_per_trigger).writeStream.foreachBatch(write)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def read_open_waits(spark: SparkSession, table: str) -> DataFrame:
    """The waits that no batch has answered, each event once."""
    rows = read_batches(spark, table)
    waits = rows.filter(F.col("event_id").isNotNull()).dropDuplicates(["event_id"])
    return _unanswered(waits, _latest(rows.filter(F.col("event_id").isNull()))).select(
        "event_id", "issue_tracker", "escalation_level", "event_timestamp")


# --- results derived from the refreshed view -------------------------------------------

def start_wait_breaches(spark: SparkSession, log_path: str, dims: TicketTables, store: str, checkpoint: str, **options):
    """Refresh a view of waits and their breaches only, which is all that
    :func:`tier_breach_counts` reads."""
    return start_view_refresh(spark, log_path, dims, store, checkpoint, view=wait_breaches, needed=log_of_waits, **options)


def tier_breach_counts(spark: SparkSession, store: str) -> DataFrame:
    """Breach counts and rates per tier over the refreshed view."""
    return breach_rates_by_tier(current_view(spark, store))


def open_waits(spark: SparkSession, store: str) -> DataFrame:
    """Waits still without a response in their ticket and tier."""
    v = current_view(spark, store, with_keys=True)
    return v.filter(F.col("timeline_status").isin(*WAIT_STATUSES) & F.col("frt_seconds").isNull()).select(
        "event_id", "issue_tracker", F.col("stored_tier").alias("escalation_level"), "event_timestamp")


def run_hourly_event_counts(spark, log_path, table, checkpoint, max_files_per_trigger=None) -> DataFrame:
    run_to_end(start_hourly_event_counts(spark, log_path, table, checkpoint, True, max_files_per_trigger))
    return read_hourly_event_counts(spark, table)


def read_hourly_event_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts stored by the latest batch."""
    rows = read_batches(spark, table)
    latest = rows.agg(F.max("batch").alias("_latest"))
    return rows.join(F.broadcast(latest), rows["batch"] == latest["_latest"], "left_semi").select(
        "hour_start", "status", "events")


def run_ticket_milestones(spark, log_path, table, checkpoint, max_files_per_trigger=None) -> DataFrame:
    run_to_end(start_ticket_milestones(spark, log_path, table, checkpoint, True, max_files_per_trigger))
    return read_ticket_milestones(spark, table)
