"""Reports over the source tables that do not need the full ticket view:
volumes, SLA usage, data quality, backlog and workload, and the documented
variants of the SLA rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.status import (
    KNOWN_STATUSES,
    KNOWN_TIERS,
    breach_flag,
    decode_sla_label,
    is_wait,
    tier_label,
)
from deskpulse.functions.timeutil import lag_micros, month_start, seconds_between
from deskpulse.operators.broadcast import bounded_broadcast
from deskpulse.operators.enrich import sla_allowances
from deskpulse.operators.timeline import (
    TICKET,
    dedupe_log,
    first_response_times,
    events_with_next_response,
    latest_event_status,
    resolution_closing_times,
    ticket_milestones,
    time_in_tier,
)
from deskpulse.plans.kpis import attach_totals, rate

# --- ticket master -----------------------------------------------------------------


def monthly_ticket_volume(tickets: DataFrame) -> DataFrame:
    """Tickets created per calendar month, ranked busiest first (ties share)."""
    months = tickets.filter(F.col("created_at").isNotNull()).groupBy(
        month_start("created_at").alias("month")
    ).agg(F.count_distinct("id").alias("tickets"))
    # One row per calendar month: the ranking window is bounded by the span.
    return months.withColumn("volume_rank", F.rank().over(Window.orderBy(F.col("tickets").desc())).cast("int"))


def creation_heatmap(tickets: DataFrame) -> DataFrame:
    """Tickets submitted per weekday (1 Monday .. 7 Sunday) and hour, as stored."""
    return tickets.filter(F.col("created_at").isNotNull()).groupBy(
        (F.weekday("created_at") + 1).cast("int").alias("weekday"),
        F.hour("created_at").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("tickets"))


def busiest_schools(tickets: DataFrame, schools: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` schools raising the most tickets, with their share."""
    with_school = tickets.filter(F.col("school").isNotNull())
    counts = with_school.groupBy("school").agg(F.count("id").alias("tickets"))
    order = [F.col("tickets").desc(), F.col("school").asc()]
    top = counts.orderBy(*order).limit(n)
    total = with_school.agg(F.count("id").alias("_all"))
    ranked = attach_totals(top, total).withColumn("school_rank", F.row_number().over(Window.orderBy(*order)))
    names = schools.select(F.col("id").alias("school"), "school_name")
    return ranked.join(names, "school", "left").select(
        F.col("school_rank").cast("int"), "school", "school_name", "tickets",
        rate("tickets", "_all").alias("ticket_share"))


def sla_usage_report(tickets: DataFrame, sla: DataFrame) -> DataFrame:
    """Tickets per SLA reference, with whether the SLA exists, is deleted and decodes."""
    usage = tickets.groupBy("sla").agg(F.count(F.lit(1)).alias("tickets"))
    allow = bounded_broadcast(sla_allowances(sla).select(F.col("id").alias("_id"), "deleted", "sla_seconds"))
    return usage.join(allow, usage["sla"] == allow["_id"], "left").select(
        "sla", "tickets", F.col("_id").isNotNull().alias("sla_exists"), "deleted", "sla_seconds")


def generalize_products(tickets: DataFrame, generics: DataFrame, default: str = "Other Product") -> DataFrame:
    """Each ticket's product replaced by its generic family; unmapped names get
    ``default`` so they cannot leak, NULL stays NULL. Exact match."""
    g = bounded_broadcast(generics.select(F.col("product").alias("_p"), "generic_name"))
    return tickets.join(g, tickets["product"] == g["_p"], "left").select(
        "id", "product",
        F.when(F.col("product").isNotNull(), F.coalesce("generic_name", F.lit(default))).alias("generic_product"))


DEFAULT_PRIORITY_RULES = {"Bug": "HIGH", "Critical": "HIGH", "Feature Request": "MEDIUM"}


def priority_from_issue_type(tickets: DataFrame, rules: dict | None = None, default: str | None = None) -> DataFrame:
    """The documented priority rule: priority derived from the issue type."""
    rules = rules or DEFAULT_PRIORITY_RULES
    expr = F.lit(default).cast("string")
    for issue_type, priority in reversed(list(rules.items())):
        expr = F.when(F.col("issue_type") == issue_type, F.lit(priority)).otherwise(expr)
    return tickets.select("id", "issue_type", expr.alias("derived_priority"))


# --- per-ticket results -------------------------------------------------------------


def slowest_tickets(log: DataFrame, tickets: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` tickets with the longest resolution time."""
    rt = resolution_closing_times(log).filter(F.col("resolution_time_seconds").isNotNull())
    order = [F.col("resolution_time_seconds").desc(), F.col(TICKET).asc()]
    top = rt.orderBy(*order).limit(n).withColumn("ticket_rank", F.row_number().over(Window.orderBy(*order)))
    info = tickets.select(F.col("id").alias(TICKET), "product", "issue_type")
    return top.join(info, TICKET, "left").select(
        F.col("ticket_rank").cast("int"), TICKET, "resolution_time_seconds", "product", "issue_type")


def status_crosstab(log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets per pair (master status, status of the latest logged event)."""
    latest = latest_event_status(log)
    t = tickets.select(F.col("id").alias(TICKET), F.col("status").alias("issue_status"))
    return t.join(latest, TICKET, "inner").groupBy("issue_status", "latest_log_status").agg(
        F.count(F.lit(1)).alias("tickets"))


def _logged_tickets(log: DataFrame, tickets: DataFrame) -> DataFrame:
    ids = log.select(TICKET).filter(F.col(TICKET).isNotNull()).distinct()
    t = tickets.select(F.col("id").alias(TICKET), "product", "school")
    return ids.join(t, TICKET, "inner")


def product_client_share(log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per product: share of logged tickets beside share of client schools."""
    lt = _logged_tickets(log, tickets)
    groups = lt.groupBy("product").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("school").alias("clients"))
    total = lt.agg(F.count(F.lit(1)).alias("_t"), F.count_distinct("school").alias("_c"))
    return attach_totals(groups, total).select(
        "product", "tickets", rate("tickets", "_t").alias("ticket_share"),
        "clients", rate("clients", "_c").alias("client_share"))


def approx_clients_per_product(log: DataFrame, tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct client schools per product (HyperLogLog++)."""
    lt = _logged_tickets(log, tickets)
    return lt.groupBy("product").agg(
        F.approx_count_distinct("school", rsd).cast("double").alias("clients_estimate"))


def ticket_creation_dates(log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per event: its ticket's creation time and the event's calendar date."""
    ev = dedupe_log(log).select("id", TICKET, "event_timestamp")
    t = tickets.select(F.col("id").alias(TICKET), F.col("created_at").alias("ticket_creation_date"))
    return ev.join(t, TICKET, "left").select(
        F.col("id").alias("event_id"), "ticket_creation_date", F.to_date("event_timestamp").alias("date_only"))


def creation_based_durations(log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per ticket: creation to first response, to last resolution, to last closing."""
    m = ticket_milestones(log)
    fr = log.filter(F.col(TICKET).isNotNull()).groupBy(TICKET).agg(
        F.min("first_response_timestamp").alias("first_response"))
    t = tickets.select(F.col("id").alias(TICKET), "created_at")
    x = t.join(m, TICKET, "left").join(fr, TICKET, "left")
    return x.select(
        TICKET,
        seconds_between("created_at", "first_response").alias("frt_from_creation_seconds"),
        seconds_between("created_at", "resolved_time").alias("resolution_from_creation_seconds"),
        seconds_between("created_at", "closed_time").alias("closing_from_creation_seconds"),
    )


def daily_open_backlog(log: DataFrame) -> DataFrame:
    """Tickets opened per day and open at the end of each day.

    A ticket counts from the date of its first OPEN until the date of its
    last CLOSED. Each ticket adds +1 at its open date and -1 at
    max(open date, close date); a running sum over a calendar of days (one
    row per day of the span) gives the backlog without comparing every ticket
    with every day.
    """
    m = ticket_milestones(log).filter(F.col("open_time").isNotNull()).select(
        F.to_date("open_time").alias("od"), F.to_date("closed_time").alias("cd"))
    plus = m.select(F.col("od").alias("day"), F.lit(1).alias("opened"), F.lit(1).alias("delta"))
    minus = m.filter(F.col("cd").isNotNull()).select(
        F.greatest("od", "cd").alias("day"), F.lit(0).alias("opened"), F.lit(-1).alias("delta"))
    deltas = plus.unionByName(minus).groupBy("day").agg(
        F.sum("opened").alias("opened"), F.sum("delta").alias("delta"))
    span = m.agg(F.min("od").alias("lo"), F.max("od").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    days = calendar.join(deltas, "day", "left")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "day", F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
        F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("backlog"))


def agent_workload_daily(log: DataFrame) -> DataFrame:
    """Events, distinct tickets and waits per assigned agent and day."""
    ev = dedupe_log(log).filter(F.col("assigned_to").isNotNull() & F.col("event_timestamp").isNotNull())
    return ev.groupBy("assigned_to", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(TICKET).alias("tickets"),
        F.count(F.when(is_wait("status"), F.lit(1))).alias("waits"),
    )


def late_arrival_report(log: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Per event date: events, events recorded more than ``limit_seconds``
    late, and the longest lag in whole seconds (rounded down)."""
    ev = dedupe_log(log).filter(F.col("event_timestamp").isNotNull()).withColumn(
        "_lag", lag_micros("event_timestamp", "created_at"))
    per_day = ev.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("_lag") > F.lit(limit_seconds * 1_000_000), F.lit(1))).alias("late_events"),
        F.max("_lag").alias("_max"),
    )
    return per_day.select("event_date", "events", "late_events",
                          F.floor(F.col("_max") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"))


# --- SLA rules -----------------------------------------------------------------------


def _event_sla(log: DataFrame, tickets: DataFrame, sla: DataFrame) -> DataFrame:
    ev = dedupe_log(log).select("id", TICKET, "escalation_level", "status")
    allow = bounded_broadcast(sla_allowances(sla).select(F.col("id").alias("_sla_id"), "priority_level", "sla_seconds"))
    t = tickets.select(F.col("id").alias(TICKET), "sla").join(allow, F.col("sla") == F.col("_sla_id"), "left")
    return ev.join(t, TICKET, "left")


def event_sla_flags(log: DataFrame, tickets: DataFrame, sla: DataFrame) -> DataFrame:
    """Per event: its ticket's SLA priority and allowance and both breach flags."""
    ev = _event_sla(log, tickets, sla)
    frt = first_response_times(log).select("event_id", "frt_seconds")
    tit = time_in_tier(log).select("event_id", "time_in_tier_seconds")
    x = ev.withColumnRenamed("id", "event_id").join(frt, "event_id", "left").join(tit, "event_id", "left")
    return x.select("event_id", "priority_level", "sla_seconds",
                    breach_flag("frt_seconds", "sla_seconds").alias("frt_breached"),
                    breach_flag("time_in_tier_seconds", "sla_seconds").alias("tier_sla_breached"))


DEFAULT_PRIORITY_FRT_LIMITS = {"HIGH": 3600, "MEDIUM": 14400, "LOW": 86400}


def priority_frt_breach(log: DataFrame, tickets: DataFrame, sla: DataFrame, limits: dict | None = None) -> DataFrame:
    """The documented first-response rule: a limit per priority level."""
    limits = limits or DEFAULT_PRIORITY_FRT_LIMITS
    limit = None
    for p, s in limits.items():
        cond = F.col("priority_level") == p
        limit = F.when(cond, F.lit(s).cast("bigint")) if limit is None else limit.when(cond, F.lit(s).cast("bigint"))
    ev = _event_sla(log, tickets, sla).filter(is_wait("status")).withColumnRenamed("id", "event_id")
    frt = first_response_times(log).select("event_id", "frt_seconds")
    x = ev.join(frt, "event_id", "left").withColumn("limit_seconds", limit.otherwise(F.lit(None).cast("bigint")))
    return x.select("event_id", "priority_level", "frt_seconds", "limit_seconds",
                    breach_flag("frt_seconds", "limit_seconds").alias("breached"))


def tier_policy_breaches(log: DataFrame, tickets: DataFrame, sla: DataFrame, policy: DataFrame) -> DataFrame:
    """Breaches against an allowance per (tier, priority) from the policy
    table; several policy rows for one pair take the smallest allowance."""
    pol = policy.groupBy("escalation_level", "priority_level").agg(
        F.min(decode_sla_label("max_duration")).alias("policy_seconds"))
    pol = bounded_broadcast(pol.select(F.col("escalation_level").alias("_tier"),
                                       F.col("priority_level").alias("_prio"), "policy_seconds"))
    ev = _event_sla(log, tickets, sla).filter(is_wait("status")).withColumnRenamed("id", "event_id")
    ev = ev.join(pol, (ev["escalation_level"] == pol["_tier"]) & (ev["priority_level"] == pol["_prio"]), "left")
    frt = first_response_times(log).select("event_id", "frt_seconds")
    tit = time_in_tier(log).select("event_id", "time_in_tier_seconds")
    x = ev.join(frt, "event_id", "left").join(tit, "event_id", "left")
    return x.select("event_id", "policy_seconds",
                    breach_flag("frt_seconds", "policy_seconds").alias("frt_breached"),
                    breach_flag("time_in_tier_seconds", "policy_seconds").alias("tier_sla_breached"))


def unanswered_waits(log: DataFrame) -> DataFrame:
    """Per tier label: waits and those never answered in their tier."""
    cols = ["id", TICKET, "escalation_level", "status", "event_timestamp", "resolution_timestamp"]
    ev = events_with_next_response(log.select(*cols)).filter(is_wait("status"))
    x = ev.withColumn("escalation_level", tier_label("escalation_level"))
    return x.groupBy("escalation_level").agg(
        F.count(F.lit(1)).alias("waits"),
        F.count(F.when(F.col("next_in_progress_ts").isNull(), F.lit(1))).alias("unanswered"),
    ).withColumn("unanswered_share", rate("unanswered", "waits"))


# --- data quality ------------------------------------------------------------------------


def _link_stats(name: str, values: DataFrame, targets: DataFrame, small_target: bool) -> DataFrame:
    vals = values.filter(F.col("v").isNotNull())
    tgt = targets.select(F.col("id").alias("v")).distinct().withColumn("_hit", F.lit(1))
    if small_target:
        tgt = bounded_broadcast(tgt)
    orphan = F.col("_hit").isNull()
    return vals.join(tgt, "v", "left").agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_rows"),
        F.count_distinct(F.when(orphan, F.col("v"))).alias("orphan_values"),
    ).select(F.lit(name).alias("link"), "checked_rows", "orphan_rows", "orphan_values")


def orphan_references(log: DataFrame, tickets: DataFrame, sla: DataFrame, agents: DataFrame,
                      users: DataFrame, schools: DataFrame) -> DataFrame:
    """Rows and distinct values per table link that point at a missing key."""
    ev = dedupe_log(log)
    links = [
        ("issue_timeline.issue_tracker", ev.select(F.col(TICKET).alias("v")), tickets, False),
        ("issue_timeline.assigned_by", ev.select(F.col("assigned_by").alias("v")), agents, True),
        ("issue_timeline.assigned_to", ev.select(F.col("assigned_to").alias("v")), agents, True),
        ("issue_timeline.resolved_by", ev.select(F.col("resolved_by").alias("v")), agents, True),
        ("issue_tracker.sla", tickets.select(F.col("sla").alias("v")), sla, True),
        ("issue_tracker.school", tickets.select(F.col("school").alias("v")), schools, False),
        ("issue_tracker.created_by_id", tickets.select(F.col("created_by_id").alias("v")), users, False),
        ("customer_support_agents.agent", agents.select(F.col("agent").alias("v")), users, False),
        ("schools.relationship_manager", schools.select(F.col("relationship_manager").alias("v")), users, False),
        ("schools.regional_manager", schools.select(F.col("regional_manager").alias("v")), users, False),
    ]
    parts = [_link_stats(*link) for link in links]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUALITY_CHECKS = (
    "repeated_row", "null_ticket", "null_timestamp", "unknown_status", "unknown_tier",
    "unknown_ticket", "unknown_agent", "resolution_before_event",
)


@dataclass(frozen=True)
class TimelineValidation:
    """Result of validating the status log.

    ``rows`` passes every row on once per id; ``failures`` keeps the failing
    rows aside with the names of the checks they fail; ``report`` counts the
    failures per check.
    """

    rows: DataFrame
    failures: DataFrame
    report: DataFrame


def validate_timeline(log: DataFrame, tickets: DataFrame, agents: DataFrame) -> TimelineValidation:
    ev = dedupe_log(log)
    known_tickets = tickets.select(F.col("id").alias("_t")).distinct()
    agent_ids = bounded_broadcast(agents.select(F.col("id").alias("_a")).distinct())
    flagged = ev.join(known_tickets, ev[TICKET] == known_tickets["_t"], "left")
    for role in ("assigned_by", "assigned_to", "resolved_by"):
        ids = agent_ids.select(F.col("_a").alias(f"_known_{role}"))
        flagged = flagged.join(ids, flagged[role] == ids[f"_known_{role}"], "left")

    def unknown_agent(c: str) -> Column:
        return F.col(c).isNotNull() & F.col(f"_known_{c}").isNull()

    checks = {
        "null_ticket": F.col(TICKET).isNull(),
        "null_timestamp": F.col("event_timestamp").isNull(),
        "unknown_status": ~F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False)),
        "unknown_tier": F.col("escalation_level").isNotNull() & ~F.col("escalation_level").isin(*KNOWN_TIERS),
        "unknown_ticket": F.col(TICKET).isNotNull() & F.col("_t").isNull(),
        "unknown_agent": unknown_agent("assigned_by") | unknown_agent("assigned_to") | unknown_agent("resolved_by"),
        "resolution_before_event": F.coalesce(F.col("resolution_timestamp") < F.col("event_timestamp"), F.lit(False)),
    }
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    marked = flagged.withColumn("failed_checks", names).drop(
        "_t", "_known_assigned_by", "_known_assigned_to", "_known_resolved_by")
    failures = marked.filter(F.size("failed_checks") > 0)
    per_check = marked.select(F.explode("failed_checks").alias("check_name")).groupBy("check_name").agg(
        F.count(F.lit(1)).alias("failed_rows"))
    repeated = log.agg((F.count(F.lit(1)) - F.count_distinct("id")).alias("failed_rows")).select(
        F.lit("repeated_row").alias("check_name"), "failed_rows")
    all_checks = log.sparkSession.createDataFrame([(c,) for c in QUALITY_CHECKS], "check_name string")
    report = F.broadcast(all_checks).join(per_check.unionByName(repeated), "check_name", "left").select(
        "check_name", F.coalesce("failed_rows", F.lit(0)).cast("bigint").alias("failed_rows"))
    return TimelineValidation(rows=marked, failures=failures, report=report)


def timeline_quality_report(log: DataFrame, tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Failing rows per check over the status log (see :func:`validate_timeline`)."""
    return validate_timeline(log, tickets, agents).report


def reopen_rate_by_product(log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per product: tickets that reached RESOLVED or CLOSED, how many of them
    were reopened afterwards (an OPEN later in (event_timestamp, id) order)
    and the share reopened, to find fixes that do not hold. Tickets missing
    from the master fall under a NULL product."""
    from deskpulse.operators.timeline import ordered_events, reopened_tickets

    ended = ordered_events(log).filter(F.col("status").isin("RESOLVED", "CLOSED")).select(TICKET).distinct()
    reopened = reopened_tickets(log).select(TICKET, F.lit(1).alias("_reopened"))
    product = tickets.select(F.col("id").alias(TICKET), "product")
    x = ended.join(reopened, TICKET, "left").join(product, TICKET, "left")
    return x.groupBy("product").agg(
        F.count(F.lit(1)).alias("ended_tickets"),
        F.count("_reopened").alias("reopened_tickets"),
    ).withColumn("reopen_rate", rate("reopened_tickets", "ended_tickets"))


def first_contact_resolution(log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per product and first tier: resolved tickets and the share resolved
    without leaving the tier they started in.

    A ticket's first tier is the tier (NULL as UNGROUPED) of its first event
    in (event_timestamp, id) order; it is resolved at first contact when no
    event before its first RESOLVED has another tier. Two grouped aggregates
    and a join by ticket; no per-ticket ordering window.
    """
    from deskpulse.operators.timeline import ordered_events

    ev = ordered_events(log)
    pos = F.struct(F.col("event_timestamp").alias("ts"), F.col("id").alias("id"))
    firsts = ev.groupBy(TICKET).agg(
        F.min(F.struct(pos.alias("p"), F.col("escalation_level").alias("tier"))).alias("_first"),
        F.min(F.when(F.col("status") == "RESOLVED", pos)).alias("_resolved_at"),
    ).filter(F.col("_resolved_at").isNotNull())
    moved = ev.join(firsts, TICKET, "inner").withColumn(
        "_moved", (pos < F.col("_resolved_at")) & ~F.col("escalation_level").eqNullSafe(F.col("_first.tier")))
    per_ticket = moved.groupBy(TICKET).agg(
        F.first(F.col("_first.tier")).alias("first_tier"),
        F.max(F.col("_moved").cast("int")).alias("_moved"),
    )
    product = tickets.select(F.col("id").alias(TICKET), "product")
    x = per_ticket.join(product, TICKET, "left").withColumn("first_tier", tier_label("first_tier"))
    return x.groupBy("product", "first_tier").agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        F.count(F.when(F.col("_moved") == 0, F.lit(1))).alias("first_contact_resolved"),
    ).withColumn("first_contact_share", rate("first_contact_resolved", "resolved_tickets"))
