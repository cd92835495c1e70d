"""What waits meet and how long they last: queues, backlogs and survival.

A wait is an event in a waiting status; it is answered by the next IN_PROGRESS
event of its ticket and tier. Mean response times leave out the waits that are
still open. The reports here count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.status import SLA_LABEL_SECONDS, is_wait, tier_label
from deskpulse.functions.timeutil import seconds_between
from deskpulse.operators.asof import DEFAULT_BUCKET_SECONDS
from deskpulse.operators.running import running_total
from deskpulse.operators.timeline import RES, STATUS, TICKET, TIER, TS, events_with_next_response
from deskpulse.plans.kpis import rate, waits
from deskpulse.session import materialize


def _answered_waits(log: DataFrame, bucket_seconds: int) -> DataFrame:
    """Each wait with a timestamp, once, with the time of its answer."""
    events = events_with_next_response(log.select("id", TICKET, TIER, STATUS, TS, RES), bucket_seconds)
    return events.filter(is_wait(STATUS) & F.col(TS).isNotNull()).withColumnRenamed("next_in_progress_ts", "answered_at")


def breaches_by_queue_length(view: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Breach rates and mean response by the length of the queue a wait met.

    The queue is the number of other waits of the tier that began earlier and
    were answered later; waits that nobody ever answered are left out of it, as
    they would fill it for ever. Lengths are grouped by powers of two.

    ``view`` is the event view with ``next_in_progress_ts``. Waits are never
    joined to waits: each adds one to its tier's queue when it begins and takes
    one off when it is answered, and a running total over these instants gives
    every queue length. The waits of one instant are summed up first.
    """
    measured = waits(view).filter(F.col("event_timestamp").isNotNull())
    queues = F.coalesce(F.col("next_in_progress_ts") > F.col("event_timestamp"), F.lit(False))
    begin = F.struct(F.col("event_timestamp").alias("at"), F.lit(True).alias("begins"),
                     F.when(queues, 1).otherwise(0).alias("change"))
    end = F.when(queues, F.struct(F.col("next_in_progress_ts").alias("at"), F.lit(False).alias("begins"),
                                  F.lit(-1).alias("change")))
    steps = measured.select(
        "escalation_level", "frt_seconds", "frt_breached", "tier_sla_breached",
        F.explode(F.array_compact(F.array(begin, end))).alias("step"),
    ).select("*", "step.*")
    begins = F.col("begins")
    instants = steps.groupBy("escalation_level", "at").agg(
        F.sum("change").alias("change"),
        F.sum(F.when(begins, F.col("change")).otherwise(0)).alias("joining"),
        F.count_if(begins).alias("waits"),
        F.count_if(begins & (F.col("frt_breached") == 1)).alias("frt_breaches"),
        F.count_if(begins & (F.col("tier_sla_breached") == 1)).alias("tier_breaches"),
        F.sum(F.when(begins, F.col("frt_seconds"))).alias("frt_total"),
        F.count(F.when(begins, F.col("frt_seconds"))).alias("answered"),
    )
    queued = running_total(instants, "escalation_level", "at", "change", "after", bucket_seconds)
    length = F.col("after") - F.col("joining")
    groups = queued.filter("waits > 0").withColumn(
        "queue_from", F.when(length > 0, F.pow(F.lit(2), F.length(F.bin(length)) - 1)).otherwise(0).cast("bigint")
    ).groupBy("escalation_level", "queue_from").agg(
        *[F.sum(c).alias(c) for c in ("waits", "frt_breaches", "tier_breaches", "frt_total", "answered")])
    return groups.select(
        "escalation_level", "queue_from", "waits", rate("frt_breaches", "waits").alias("frt_breach_rate"),
        rate("tier_breaches", "waits").alias("tier_breach_rate"), rate("frt_total", "answered").alias("mean_frt_seconds"))


def response_survival(log: DataFrame, after_seconds: tuple[int, ...] = tuple(SLA_LABEL_SECONDS.values()),
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per tier: the share of waits still unanswered after each duration.

    Kaplan-Meier estimate: an open wait counts among the waiting for as long as
    the log has watched it, up to the log's latest event. Waits without a
    ticket, tier or timestamp are left out.

    Durations are whole seconds, and those beyond the longest one asked for
    count as one value, so a tier has at most that many rows to run through.
    """
    horizon = max(after_seconds)
    latest = log.agg(F.max(TS)).scalar()
    lasting = _answered_waits(log, bucket_seconds).filter(F.col(TICKET).isNotNull() & F.col(TIER).isNotNull()).select(
        TIER, F.col("answered_at").isNotNull().alias("answered"),
        seconds_between(TS, F.coalesce("answered_at", latest)).alias("seconds"))
    durations = lasting.groupBy(TIER, F.least("seconds", F.lit(horizon + 1)).alias("seconds")).agg(
        F.count(F.lit(1)).alias("ending"), F.count_if("answered").alias("answers"))
    longer = Window.partitionBy(TIER).orderBy(F.col("seconds").desc())
    steps = durations.withColumn("waiting", F.sum("ending").over(longer)).withColumn(
        "staying", 1 - F.col("answers") / F.col("waiting"))
    shares = steps.groupBy(TIER).agg(F.sum("ending").alias("waits"), F.array(*[
        F.struct(F.lit(after).cast("bigint").alias("after_seconds"),
                 F.coalesce(F.product(F.when(F.col("seconds") <= after, F.col("staying"))), F.lit(1.0)).alias("waiting_share"))
        for after in after_seconds]).alias("shares"))
    return shares.select(TIER, "waits", F.inline("shares")).select(TIER, "after_seconds", "waits", "waiting_share")


def tier_backlog_daily(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per tier and day: waits that began, and waits unanswered at midnight.

    Every tier has a row for each day of the log. Days are added up per tier
    after counting, so a tier has as many rows as the log has days.
    """
    steps = _answered_waits(log, bucket_seconds).select(tier_label(TIER).alias(TIER), F.inline(F.array(
        F.struct(F.to_date(TS).alias("day"), F.lit(1).alias("begun"), F.lit(0).alias("answers")),
        F.struct(F.to_date("answered_at").alias("day"), F.lit(0).alias("begun"), F.lit(1).alias("answers")),
    ))).filter(F.col("day").isNotNull())
    counts = materialize(steps.groupBy(TIER, "day").agg(F.sum("begun").alias("new_waits"), F.sum("answers").alias("answers")))
    span = log.agg(F.to_date(F.min(TS)).alias("first"), F.to_date(F.max(TS)).alias("last"))
    every_day = counts.select(TIER).distinct().select(TIER, F.explode(F.sequence(
        span.select("first").scalar(), span.select("last").scalar())).alias("day"))
    so_far = Window.partitionBy(TIER).orderBy("day")
    return every_day.join(counts, [TIER, "day"], "left").select(
        TIER, "day", F.coalesce("new_waits", F.lit(0)).alias("new_waits"),
        F.coalesce(F.sum(F.col("new_waits") - F.col("answers")).over(so_far), F.lit(0)).alias("unanswered"))
