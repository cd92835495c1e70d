"""Writers: the faithful view as a text extract, the event view as a
month-partitioned table, and the end-to-end report run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from deskpulse.operators.asof import DEFAULT_BUCKET_SECONDS
from deskpulse.plans import views
from deskpulse.sources.extract import read_extract_csv, with_line_numbers
from deskpulse.sources.sinks import write_csv, write_parquet
from deskpulse.sources.tables import TicketTables

def as_text(df: DataFrame, typed: tuple[str, ...] = ()) -> DataFrame:
    """Every column as text: timestamps as ``dd/MM/yyyy HH:mm:ss`` (fractions
    dropped), numbers in plain decimal, NULL as ''.

    Timestamps are rearranged as text: formatting one without a time zone would
    first place it in the session's, where some local times do not exist."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in typed:
            cols.append(c)
            continue
        text = c.cast("string")
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            text = F.regexp_replace(text, r"^(\d+)-(\d+)-(\d+) ([^.]*).*$", "$3/$2/$1 $4")
        cols.append(F.coalesce(text, F.lit("")).alias(f.name))
    return df.select(*cols)


def view_extract(tables: TicketTables, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The faithful view plus ``date_only`` (midnight of the event) and
    ``ticket_creation_date``, every value as text."""
    v = views.ticket_view(tables, bucket_seconds, with_created=True)
    v = v.withColumn("date_only", F.to_date("event_timestamp").cast("timestamp_ntz")).withColumnRenamed(
        "ticket_created_at", "ticket_creation_date")
    return as_text(v.select(*views.VIEW_COLUMNS, "date_only", "ticket_creation_date", "_order_ticket", "_order_ts"),
                   typed=("_order_ticket", "_order_ts"))


def write_view_extract(tables: TicketTables, path: str, mode: str = "errorifexists", compression: str = "none") -> int:
    """Write the extract as one CSV file set with a header, lines ordered by
    ticket then event time (NULLs first); returns the lines written."""
    ex = view_extract(tables)
    ordered = ex.orderBy(F.col("_order_ticket").asc_nulls_first(), F.col("_order_ts").asc_nulls_first()).drop(
        "_order_ticket", "_order_ts")
    return write_csv(ordered, path, mode=mode, compression=compression)


# Columns of the extract that hold numbers; the others are text or dates.
NUMBER_COLUMNS = {
    **dict.fromkeys(("issue_tracker", "work_duration_seconds", "frt_seconds", "time_in_tier_seconds", "resolution_time_seconds",
                     "closing_time_seconds", "assigned_by", "assigned_to", "resolved_by"), "bigint"),
    "frt_breached": "int", "tier_sla_breached": "int",
}


def extract_to_dataset(tables: TicketTables, folder: str) -> tuple[DataFrame, int]:
    """From the source tables to the anonymized dataset by way of text files.

    Below ``folder``, ``extract`` gets the view as gzipped CSV files, ``dataset`` the
    cleaned and anonymized lines read back from them, and ``token_dictionary``
    the names behind the tokens. Only ``dataset`` is meant to be passed on.
    Returns the dataset and the number of lines loaded.
    """
    from deskpulse.plans import cleaning

    spark = tables.issue_timeline.sparkSession
    write_view_extract(tables, f"{folder}/extract", compression="gzip")
    lines = with_line_numbers(cleaning.require_columns(read_extract_csv(spark, f"{folder}/extract", "UTF-8")))
    typed = cleaning.null_marker_cleanup(lines).withColumns({c: F.col(c).cast(kind) for c, kind in NUMBER_COLUMNS.items()})
    loaded = cleaning.run_anonymize_extract(spark, typed, f"{folder}/dataset", f"{folder}/token_dictionary")
    return spark.read.parquet(f"{folder}/dataset").drop("line_no"), loaded


def write_ticket_view(tables: TicketTables, path: str, mode: str = "errorifexists") -> int:
    """Write the faithful view ordered by ticket then event time, NULLs
    first, as Parquet; returns the rows written."""
    v = views.ticket_view(tables)
    ordered = v.orderBy(F.col("issue_tracker").asc_nulls_first(), F.col("event_timestamp").asc_nulls_first())
    return write_parquet(ordered, path, mode=mode)


def write_event_view(view: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the event view as a table partitioned by event month (events
    without a timestamp land in the NULL partition). Each task writes its own
    files per month, so a busy month is written by many tasks."""
    view.withColumn("event_month", F.date_format("event_timestamp", "yyyy-MM")).write.mode(
        mode).partitionBy("event_month").parquet(path)


def run_ticket_report(spark: SparkSession, tables: TicketTables, generics: DataFrame, out: str) -> DataFrame:
    """End to end: build the event view, anonymize it, store it partitioned by
    month and write every dashboard KPI table from it under ``out``.

    Names and places appear under ``out`` as tokens only; the clear view never
    leaves the work folder. Returns one row per table written with its row count.
    """
    from deskpulse.plans import cleaning, kpis, reports

    stored = f"{out}/anonymized_view"
    write_event_view(cleaning.anonymize_view(views.ticket_view_by_event(tables, with_keys=True), generics), stored)
    view = spark.read.parquet(stored).drop("event_month")
    school_tokens = view.select(F.col("school").alias("id"), "school_name").distinct()
    outputs = {
        "tier_response_summary": kpis.tier_response_summary(view),
        "sla_breach_rate": kpis.sla_breach_rate(view),
        "frt_breach_rate": kpis.frt_breach_rate(view),
        "mean_first_response": kpis.mean_first_response(view),
        "mean_total_tier_time": kpis.mean_total_tier_time(view),
        "mean_resolution_time": kpis.mean_resolution_time(view),
        "mean_closing_time": kpis.mean_closing_time(view),
        "priority_profile": kpis.priority_profile(view),
        "breach_overshoot": kpis.breach_overshoot(view),
        "breach_rates_by_tier": kpis.breach_rates_by_tier(view),
        "escalation_funnel": kpis.escalation_funnel(view),
        "tier_bottlenecks": kpis.tier_bottlenecks(view),
        "product_volume_share": kpis.product_volume_share(view),
        "breach_association": kpis.breach_association(view),
        "issue_type_mix": kpis.issue_type_mix(view),
        "agent_performance": kpis.agent_performance(view),
        "drill_down_cube": kpis.drill_down_cube(view),
        "duration_labels": kpis.duration_labels(view),
        "school_sla_scorecard": kpis.school_sla_scorecard(view, school_tokens),
        "staffing_breach_profile": kpis.staffing_breach_profile(view),
        "geography_rollup": kpis.geography_rollup(view),
        "monthly_breach_trend": kpis.monthly_breach_trend(view),
        "tier_priority_breach_matrix": kpis.tier_priority_breach_matrix(view),
        "worst_breaches": kpis.worst_breaches(view),
        "approx_frt_quantiles": kpis.approx_frt_quantiles(view),
        "monthly_ticket_volume": reports.monthly_ticket_volume(tables.issue_tracker),
        "product_client_share": reports.product_client_share(tables.issue_timeline, tables.issue_tracker),
    }
    rows = [("anonymized_view", view.count(), stored)]
    rows += [(name, write_parquet(df, f"{out}/{name}"), f"{out}/{name}") for name, df in outputs.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, path string")
