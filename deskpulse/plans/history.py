"""How tickets, schools and published figures develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.status import OPEN_STATUS, RESOLVED_STATUS, breach_flag, is_response, is_wait, tier_label
from deskpulse.functions.timeutil import month_start, seconds_between
from deskpulse.operators.asof import DEFAULT_BUCKET_SECONDS, bucket_of, scan_extreme
from deskpulse.operators.broadcast import bounded_broadcast
from deskpulse.operators.enrich import sla_allowances
from deskpulse.operators.timeline import RES, STATUS, TICKET, TIER, TS, events_with_next_response
from deskpulse.plans.kpis import rate


def resolution_time_breakdown(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per tier and status: the seconds that tickets spent in it between their
    first OPEN and their last RESOLVED, the tickets concerned and the share.

    An event's tier and status hold until the ticket's next event. Such a span
    counts if an OPEN lies at or before it and a RESOLVED after it, so tickets
    need no join with their milestones: bucketed scans find all three
    neighbours, and a long ticket is spread over many tasks.
    """
    bucket, place = "_bucket", F.struct(F.col(TS).alias("ts"), F.col("id").alias("id"))
    raw = log.select("id", TICKET, TIER, STATUS, TS).filter(F.col(TICKET).isNotNull() & F.col(TS).isNotNull()).withColumns({
        bucket: bucket_of(TS, bucket_seconds),
        "_event": place,
        "_open": F.when(F.col(STATUS) == OPEN_STATUS, place),
        "_resolved": F.when(F.col(STATUS) == RESOLVED_STATUS, place),
    })
    spans = raw.repartition(TICKET, bucket).dropDuplicates([TICKET, bucket, "id"])
    for value, out, direction in (("_event", "_next", "forward"), ("_resolved", "_end", "forward"), ("_open", "_begin", "backward")):
        spans = scan_extreme(spans, keys=[TICKET], order=[TS, "id"], value=value, out=out, direction=direction,
                             inclusive=direction == "backward", bucket_col=bucket, summaries_from=raw)
    spans = spans.filter(F.col("_begin").isNotNull() & F.col("_end").isNotNull()).select(
        TICKET, tier_label(TIER).alias(TIER), STATUS, seconds_between(F.col(TS), F.col("_next.ts")).alias("seconds"))
    per_ticket = spans.filter(F.col("seconds") > 0).groupBy(TICKET, TIER, STATUS).agg(F.sum("seconds").alias("seconds"))
    return per_ticket.groupBy(TIER, STATUS).agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("seconds").alias("seconds"),
    ).withColumn("share", rate(F.col("seconds"), F.sum("seconds").over(Window.partitionBy())))


def month_end_breach_report(log: DataFrame, tickets: DataFrame, sla: DataFrame,
                            bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per month: breach rates of its waits as known when it ended, and as known today.

    The log is read in editions: today's, and one for each month's end with what
    had been recorded by then. A month's edition needs the waits of that month
    only. A response answers earlier waits, so it belongs to the editions from
    the month of its recording to that of its event, which are mostly one and
    the same. One look-ahead then answers the waits of all editions.
    """
    own, recorded = month_start(TS), month_start("created_at")
    months = F.when(recorded <= own, F.when(is_wait(STATUS), F.array(own)).otherwise(F.sequence(recorded, own, F.expr("INTERVAL 1 MONTH"))))
    today = F.array(F.lit(None).cast("date"))
    editions = log.filter(F.col(TS).isNotNull() & (is_wait(STATUS) | is_response(STATUS))).select(
        "id", TICKET, TIER, STATUS, TS, RES, F.explode(F.concat(today, F.coalesce(months, F.array().cast("array<date>")))).alias("_as_of"))
    known = F.col("_as_of").isNull() | (F.col(RES) < F.add_months("_as_of", 1).cast("timestamp_ntz"))
    editions = editions.withColumns({RES: F.when(known, F.col(RES)), "_edition": F.coalesce(F.col("_as_of").cast("string"), F.lit("today"))})
    waits = events_with_next_response(editions, bucket_seconds, keys=(TICKET, TIER, "_edition")).filter(is_wait(STATUS))

    allowed = bounded_broadcast(sla_allowances(sla).select(F.col("id").alias("sla"), "sla_seconds"))
    allowed = tickets.select(F.col("id").alias(TICKET), "sla").join(allowed, "sla").select(TICKET, "sla_seconds")
    flagged = waits.join(allowed, TICKET, "left").select(
        month_start(TS).alias("month"), F.col("_as_of").isNotNull().alias("_published"),
        breach_flag(seconds_between(TS, "next_in_progress_ts"), "sla_seconds").alias("_frt"),
        breach_flag(seconds_between(TS, "next_resolution_ts"), "sla_seconds").alias("_tier"))
    sums = {f"{name}_{part}": F.coalesce(F.sum(F.when(F.col("_published") == published, value)), F.lit(0))
            for name, published in (("published", True), ("current", False))
            for part, value in (("waits", F.lit(1)), ("frt", F.col("_frt")), ("tier", F.col("_tier")))}
    counted = flagged.groupBy("month").agg(*[column.alias(name) for name, column in sums.items()])
    return counted.select("month", *[column for name in ("published", "current") for column in (
        F.col(f"{name}_waits"),
        rate(f"{name}_frt", f"{name}_waits").alias(f"{name}_frt_breach_rate"),
        rate(f"{name}_tier", f"{name}_waits").alias(f"{name}_tier_breach_rate"))])


def school_adoption_cohorts(tickets: DataFrame) -> DataFrame:
    """Per month of adoption and calendar month: schools that raised tickets,
    and how many. A school adopts the tracker with its first ticket."""
    monthly = tickets.filter(F.col("school").isNotNull() & F.col("created_at").isNotNull()).groupBy(
        "school", month_start("created_at").alias("month")).agg(F.count(F.lit(1)).alias("tickets"))
    adopted = monthly.groupBy("school").agg(F.min("month").alias("adoption_month"))
    return monthly.join(adopted, "school").groupBy("adoption_month", "month").agg(
        F.count(F.lit(1)).alias("schools"), F.sum("tickets").alias("tickets"))
