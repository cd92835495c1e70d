"""Timeline metrics over the ticket status log.

The log holds one row per recorded ticket action. Rows delivered twice share
their ``id`` and are full copies, so per-event outputs keep one row per id.
Aggregates that only take minima and maxima read the raw log: copies cannot
change them, and skipping the de-duplication there lets those stages start
without waiting for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.status import (
    CLOSED_STATUS,
    OPEN_STATUS,
    RESOLVED_STATUS,
    is_response,
    is_wait,
)
from deskpulse.functions.timeutil import seconds_between
from deskpulse.operators.asof import DEFAULT_BUCKET_SECONDS, bucket_of, scan_extreme
from deskpulse.operators.broadcast import bounded_broadcast
from deskpulse.session import materialize

TICKET = "issue_tracker"
TIER = "escalation_level"
STATUS = "status"
TS = "event_timestamp"
RES = "resolution_timestamp"
#: Number of a big ticket's part; 0 for other tickets.
PART = "_part"
#: A ticket is big if it has more events than this and at least this share of the log.
BIG_TICKET_ROWS, BIG_TICKET_SHARE = 10_000, 0.001


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per log id; repeated deliveries of a row are identical copies."""
    return log.dropDuplicates(["id"])


def events_with_next_response(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                              keys: tuple[str, ...] = (TICKET, TIER)) -> DataFrame:
    """Every log event (one per id) with its next response.

    ``next_in_progress_ts`` is the earliest IN_PROGRESS event of the same
    ticket and tier at or after the event (ties included), and
    ``next_resolution_ts`` the earliest resolution among the IN_PROGRESS
    events at that instant, NULL if any of them has none. Events with a NULL
    ticket, tier or timestamp match nothing. ``keys`` names the columns that an
    event and its response share.

    The log is shuffled once, by (ticket, tier, hour bucket). Repeated copies
    of a row share every column, so they meet in the same partition and are
    dropped there; the bucketed look-ahead of :func:`scan_extreme` then runs
    on the same partitions without another shuffle, while the per-bucket
    minima are aggregated straight from the scan. A ticket holding a large
    share of the log is spread over one task per bucket.
    """
    bucket = "_bucket"
    raw = log.withColumns({
        bucket: bucket_of(TS, bucket_seconds),
        "_candidate": F.when(is_response(STATUS),
                             F.struct(F.col(TS).alias("at"), F.col(RES).alias("resolution"))),
    })
    events = raw.repartition(*keys, bucket).dropDuplicates([*keys, bucket, "id"])
    scanned = scan_extreme(
        events, keys=list(keys), order=[TS], value="_candidate", out="_next",
        direction="forward", inclusive=True, bucket_col=bucket, summaries_from=raw,
    )
    return scanned.withColumns({
        "next_in_progress_ts": F.col("_next.at"),
        "next_resolution_ts": F.col("_next.resolution"),
    }).drop("_candidate", "_next", bucket)


def ticket_milestones(log: DataFrame) -> DataFrame:
    """Per non-NULL ticket: first OPEN, last RESOLVED, last CLOSED and latest
    event time of any status."""
    return log.filter(F.col(TICKET).isNotNull()).groupBy(TICKET).agg(
        F.min(F.when(F.col(STATUS) == OPEN_STATUS, F.col(TS))).alias("open_time"),
        F.max(F.when(F.col(STATUS) == RESOLVED_STATUS, F.col(TS))).alias("resolved_time"),
        F.max(F.when(F.col(STATUS) == CLOSED_STATUS, F.col(TS))).alias("closed_time"),
        F.max(F.col(TS)).alias("last_event_ts"),
    )


def big_tickets(log: DataFrame, rows: int = BIG_TICKET_ROWS) -> list:
    """Tickets of more than ``rows`` events that hold at least a thousandth of
    the log; None stands for the events without a ticket."""
    frequent = log.filter(F.col(TICKET).isNotNull()).stat.freqItems([TICKET], BIG_TICKET_SHARE).first()[0]
    counts = log.filter(F.col(TICKET).isin(frequent) | F.col(TICKET).isNull()).groupBy(TICKET).count()
    return [r[0] for r in counts.filter(F.col("count") > rows).collect()]  # at most a thousand and one


def timeline_in_parts(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                      big_rows: int = BIG_TICKET_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """:func:`event_timeline` for further joins by ticket, and the parts of big tickets.

    The log is shuffled once, by ticket, and all that a ticket's events tell
    about each other is found there. Only big tickets (:func:`big_tickets`) are
    cut into parts of ``bucket_seconds``, which a column :data:`PART` numbers; a
    small table of what lies in later parts completes them. Events without a
    ticket are parts of their own. Join by ticket and part to keep events where
    they are. Without big tickets there is no such column, and no table of parts.
    """
    big = big_tickets(log, big_rows)
    known = [t for t in big if t is not None]
    keys = [TICKET, PART] if big else [TICKET]
    part = F.when(F.col(TICKET).isNull(), F.col("id")).when(
        F.col(TICKET).isin(known), F.coalesce(bucket_of(TS, bucket_seconds), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    response = F.when(is_response(STATUS) & F.col(TS).isNotNull(), F.struct(F.col(TS).alias("at"), F.col(RES).alias("resolution")))
    milestones = {
        "open_time": (F.min, F.when(F.col(STATUS) == OPEN_STATUS, F.col(TS))),
        "resolved_time": (F.max, F.when(F.col(STATUS) == RESOLVED_STATUS, F.col(TS))),
        "closed_time": (F.max, F.when(F.col(STATUS) == CLOSED_STATUS, F.col(TS))),
        "last_event_ts": (F.max, F.col(TS)),
    }
    log = log.withColumn(PART, part) if big else log
    onwards = Window.partitionBy(*keys, TIER).orderBy(F.col(TS).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    events = log.repartition(*keys).dropDuplicates([*keys, "id"]).withColumn("_next", F.min(response).over(onwards)).withColumns(
        {name: F.when(F.col(TICKET).isNotNull(), agg(value).over(whole)) for name, (agg, value) in milestones.items()})
    parts = None
    if big:
        summary = materialize(log.filter(F.col(TICKET).isin(known)).groupBy(*keys, TIER).agg(
            F.min(response).alias("_soonest"), *[agg(value).alias(name) for name, (agg, value) in milestones.items()]))
        later = Window.partitionBy(TICKET, TIER).orderBy(F.col(PART).desc()).rowsBetween(Window.unboundedPreceding, -1)
        beyond = bounded_broadcast(summary.select(*keys, TIER, F.min("_soonest").over(later).alias("_beyond")), bound_by=summary)
        over_all = F.broadcast(summary.groupBy(TICKET).agg(*[agg(name).alias(f"_{name}") for name, (agg, _) in milestones.items()]))
        events = events.join(beyond, [*keys, TIER], "left").join(over_all, TICKET, "left").withColumns(
            {"_next": F.least("_next", "_beyond")} | {name: F.coalesce(f"_{name}", name) for name in milestones}).drop(
            "_beyond", *[f"_{name}" for name in milestones])
        parts = summary.select(*keys).distinct()
    placed = F.col(TICKET).isNotNull() & F.col(TIER).isNotNull() & F.col(TS).isNotNull()
    events = events.withColumns({
        "next_in_progress_ts": F.when(placed, F.col("_next.at")),
        "next_resolution_ts": F.when(placed, F.col("_next.resolution")),
    }).drop("_next")
    wait = is_wait(STATUS)
    return events.withColumns({
        "frt_seconds": F.when(wait, seconds_between(TS, "next_in_progress_ts")),
        "time_in_tier_seconds": F.when(wait, seconds_between(TS, "next_resolution_ts")),
        "work_duration_seconds": F.when(
            is_response(STATUS) & F.col(RES).isNotNull(), seconds_between(TS, RES)
        ),
        "is_final_row": F.when(
            F.col(TICKET).isNotNull() & (F.col(TS) == F.col("last_event_ts")), F.lit(1)
        ).otherwise(F.lit(0)).cast("int"),
        "ticket_resolution_seconds": seconds_between("open_time", "resolved_time"),
        "ticket_closing_seconds": seconds_between("resolved_time", "closed_time"),
    }), parts


def event_timeline(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, big_rows: int = BIG_TICKET_ROWS) -> DataFrame:
    """Every log event (one per id) with its next response, its durations and
    its ticket's milestones.

    Adds ``next_in_progress_ts``, ``next_resolution_ts``, ``frt_seconds`` and
    ``time_in_tier_seconds`` (waits only), ``work_duration_seconds``
    (IN_PROGRESS events with a resolution), ``open_time``, ``resolved_time``,
    ``closed_time``, ``is_final_row`` and the ticket-level
    ``ticket_resolution_seconds`` / ``ticket_closing_seconds``.
    """
    return timeline_in_parts(log, bucket_seconds, big_rows)[0].drop(PART)


def next_response(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per event: the earliest IN_PROGRESS event of its ticket and tier at or
    after it, and that response's resolution time."""
    events = events_with_next_response(log.select("id", TICKET, TIER, STATUS, TS, RES), bucket_seconds)
    return events.select(F.col("id").alias("event_id"), "next_in_progress_ts", "next_resolution_ts")


def first_response_times(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per wait: seconds from the wait to the next response in its ticket and tier."""
    events = events_with_next_response(log.select("id", TICKET, TIER, STATUS, TS, RES), bucket_seconds)
    return events.filter(is_wait(STATUS)).select(
        F.col("id").alias("event_id"), TICKET, TIER,
        seconds_between(TS, "next_in_progress_ts").alias("frt_seconds"),
    )


def time_in_tier(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per wait: seconds from the wait to the resolution of its next response."""
    events = events_with_next_response(log.select("id", TICKET, TIER, STATUS, TS, RES), bucket_seconds)
    return events.filter(is_wait(STATUS)).select(
        F.col("id").alias("event_id"), TICKET, TIER,
        seconds_between(TS, "next_resolution_ts").alias("time_in_tier_seconds"),
    )


def work_durations(log: DataFrame) -> DataFrame:
    """Per IN_PROGRESS event with a resolution: seconds of work until it."""
    return (
        dedupe_log(log.filter(is_response(STATUS) & F.col(RES).isNotNull() & F.col(TS).isNotNull()))
        .select(F.col("id").alias("event_id"), TICKET, TIER,
                seconds_between(TS, RES).alias("work_duration_seconds"))
    )


def resolution_closing_times(log: DataFrame) -> DataFrame:
    """Per ticket: first OPEN to last RESOLVED, and last RESOLVED to last CLOSED."""
    m = ticket_milestones(log)
    return m.select(
        TICKET,
        seconds_between("open_time", "resolved_time").alias("resolution_time_seconds"),
        seconds_between("resolved_time", "closed_time").alias("closing_time_seconds"),
    )


def final_event_flags(log: DataFrame) -> DataFrame:
    """Per event: 1 when it sits at its ticket's latest timestamp (ties all get 1)."""
    last = log.filter(F.col(TICKET).isNotNull()).groupBy(TICKET).agg(F.max(TS).alias("_last"))
    events = dedupe_log(log).select("id", TICKET, TS)
    return events.join(last, on=TICKET, how="left").select(
        F.col("id").alias("event_id"),
        F.when(F.col(TICKET).isNotNull() & (F.col(TS) == F.col("_last")), F.lit(1))
        .otherwise(F.lit(0)).cast("int").alias("is_final_row"),
    )


def ordered_events(log: DataFrame) -> DataFrame:
    """De-duplicated events with a ticket and a timestamp, for per-ticket
    sequence logic ordered by (event_timestamp, id)."""
    return dedupe_log(log.filter(F.col(TICKET).isNotNull() & F.col(TS).isNotNull()))


def previous_event(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   bucket_col: str | None = None) -> DataFrame:
    """Add ``_prev``: the struct (ts, id, tier, status) of the event just
    before each event of its ticket in (event_timestamp, id) order."""
    with_self = events.withColumn(
        "_self", F.struct(F.col(TS).alias("ts"), F.col("id").alias("id"),
                          F.col(TIER).alias("tier"), F.col(STATUS).alias("status"))
    )
    return scan_extreme(
        with_self, keys=[TICKET], order=[TS, "id"], value="_self", out="_prev",
        direction="backward", inclusive=False, bucket_seconds=bucket_seconds, bucket_col=bucket_col,
    ).drop("_self")


def tier_dwell(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Stays of a ticket in one tier, as documented for time in tier.

    Events of a ticket are ordered by (event_timestamp, id). A stay begins at
    the first event, where the tier differs from the previous event's (NULL
    being a tier value of its own), and at an OPEN directly after a RESOLVED
    or CLOSED. It ends at the first later event that begins a stay or is
    RESOLVED.

    The log is shuffled once, by (ticket, hour bucket); copies of a row are
    dropped inside those partitions, and both the look-behind and the
    look-ahead are bucketed scans on the same partitioning, so a long ticket
    is spread over many tasks. The look-behind's result is materialized once
    because the look-ahead reads it twice.
    """
    bucket = "_bucket"
    keyed = log.select("id", TICKET, TIER, STATUS, TS).filter(F.col(TICKET).isNotNull() & F.col(TS).isNotNull()).withColumn(
        bucket, bucket_of(TS, bucket_seconds))
    ev = keyed.repartition(TICKET, bucket).dropDuplicates([TICKET, bucket, "id"])
    # the look-ahead reads the look-behind's result twice (rows and bucket
    # summaries); compute it once
    ev = materialize(previous_event(ev, bucket_col=bucket))
    prev = F.col("_prev")
    begins = (
        prev.isNull()
        | ~F.col(TIER).eqNullSafe(prev["tier"])
        | ((F.col(STATUS) == OPEN_STATUS) & prev["status"].isin(RESOLVED_STATUS, CLOSED_STATUS))
    )
    ev = ev.withColumn("_begins", F.coalesce(begins, F.lit(False)))
    ev = ev.withColumn(
        "_end_mark",
        F.when(F.col("_begins") | (F.col(STATUS) == RESOLVED_STATUS),
               F.struct(F.col(TS).alias("ts"), F.col("id").alias("id"))),
    )
    ended = scan_extreme(
        ev, keys=[TICKET], order=[TS, "id"], value="_end_mark", out="_end",
        direction="forward", inclusive=False, bucket_col=bucket,
    )
    return ended.filter("_begins").select(
        TICKET,
        F.col("id").alias("stay_start_id"),
        TIER,
        F.col(TS).alias("entered"),
        F.col("_end.ts").alias("left_at"),
        seconds_between(F.col(TS), F.col("_end.ts")).alias("dwell_seconds"),
    )


def tier_transition_counts(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Counts of consecutive stay pairs (from_tier, to_tier) per the stays of
    :func:`tier_dwell`, tiers shown with NULL as UNGROUPED."""
    from deskpulse.functions.status import tier_label

    stays = tier_dwell(log, bucket_seconds).select(
        TICKET, F.col("entered").alias(TS), F.col("stay_start_id").alias("id"),
        F.col(TIER), F.lit(None).cast("string").alias(STATUS),
    )
    with_prev = previous_event(stays, bucket_seconds)
    pairs = with_prev.filter(F.col("_prev").isNotNull()).select(
        TICKET,
        tier_label(F.col("_prev.tier")).alias("from_tier"),
        tier_label(F.col(TIER)).alias("to_tier"),
    )
    return pairs.groupBy("from_tier", "to_tier").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct(TICKET).alias("tickets"),
    )


def reopened_tickets(log: DataFrame) -> DataFrame:
    """Tickets with an OPEN event after some RESOLVED or CLOSED event in
    (event_timestamp, id) order: how many such reopenings and the first one.

    The earliest RESOLVED/CLOSED position per ticket is a grouped minimum; an
    OPEN reopens the ticket when it lies after that position. No per-ticket
    ordering window is needed.
    """
    ev = ordered_events(log)
    first_end = ev.filter(F.col(STATUS).isin(RESOLVED_STATUS, CLOSED_STATUS)).groupBy(TICKET).agg(
        F.min(F.struct(F.col(TS).alias("ts"), F.col("id").alias("id"))).alias("_first_end")
    )
    opens = ev.filter(F.col(STATUS) == OPEN_STATUS).select(TICKET, "id", TS)
    reopen = opens.join(first_end, on=TICKET, how="inner").filter(
        F.struct(F.col(TS).alias("ts"), F.col("id").alias("id")) > F.col("_first_end")
    )
    return reopen.groupBy(TICKET).agg(
        F.count(F.lit(1)).alias("reopenings"),
        F.min(TS).alias("first_reopen_ts"),
    )


def agent_reassignment_loops(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per ticket and agent: how often the ticket came back to the agent after
    somebody else had held it, and when first.

    Events without an assignee change nothing. Two bucketed scans spread a long
    ticket over many tasks: one finds the events at which the holder changes,
    the other those whose new holder has held the ticket before.
    """
    agent, earlier = "assigned_to", "_earlier"
    held = ordered_events(log.filter(F.col(agent).isNotNull())).select(
        TICKET, "id", TS, agent, F.struct(F.col(TS).alias("ts"), F.col("id").alias("id"), F.col(agent).alias("agent")).alias("_self"))
    scan = {"order": [TS, "id"], "value": "_self", "out": earlier, "direction": "backward", "inclusive": False,
            "bucket_seconds": bucket_seconds}
    handovers = scan_extreme(held, keys=[TICKET], **scan).filter(
        F.col(earlier).isNull() | (F.col(f"{earlier}.agent") != F.col(agent))).drop(earlier)
    returns = scan_extreme(materialize(handovers), keys=[TICKET, agent], **scan).filter(F.col(earlier).isNotNull())
    return returns.groupBy(TICKET, F.col(agent).alias("agent_id")).agg(
        F.count(F.lit(1)).alias("returns"), F.min(TS).alias("first_return_ts"))


def latest_event_status(log: DataFrame) -> DataFrame:
    """Per ticket: the status of its event with the greatest timestamp, ties
    going to the greatest id (a grouped max over a struct, no sort)."""
    ev = ordered_events(log)
    return ev.groupBy(TICKET).agg(
        F.max(F.struct(F.col(TS).alias("ts"), F.col("id").alias("id"), F.col(STATUS).alias("status"))).alias("_last")
    ).select(TICKET, F.col("_last.status").alias("latest_log_status"))


def tied_event_groups(log: DataFrame) -> DataFrame:
    """Instants of one ticket held by two or more distinct events."""
    ev = ordered_events(log)
    g = ev.groupBy(TICKET, TS).agg(
        F.count(F.lit(1)).alias("events"),
        F.array_sort(F.collect_set(STATUS)).alias("statuses"),
    ).filter(F.col("events") >= 2)
    return g.select(TICKET, TS, F.col("events").cast("bigint"), "statuses",
                    (F.col("events") * F.col("events")).cast("bigint").alias("view_rows"))
