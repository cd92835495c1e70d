"""The ticket views: every log event with its metrics and details.

``ticket_view`` is the faithful view. Each event is repeated once per log row
sharing its ticket and timestamp (those rows supply the assignment ids) and
once per agent matched by assignee or resolver.

``ticket_view_by_event`` keeps exactly one row per event, with the event's own
assignments and the SLA allowance, and is the base of every KPI: averages over
the faithful view would weigh tied events several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.status import breach_flag, is_response, is_wait, tier_label
from deskpulse.functions.timeutil import seconds_between
from deskpulse.operators.asof import DEFAULT_BUCKET_SECONDS
from deskpulse.operators.enrich import agent_directory, attach_role_agents, match_structs, sla_allowances, ticket_details
from deskpulse.operators.broadcast import bounded_broadcast
from deskpulse.operators.timeline import PART, events_with_next_response, timeline_in_parts
from deskpulse.sources.tables import TicketTables

VIEW_COLUMNS = (
    "issue_tracker", "escalation_level", "timeline_status", "event_timestamp",
    "first_response_timestamp", "resolution_timestamp", "work_duration_seconds",
    "frt_seconds", "time_in_tier_seconds", "resolution_time_seconds",
    "closing_time_seconds", "issue_category", "product", "issue_status",
    "sub_module", "issue_title", "issue_type", "school_name", "region", "country",
    "county", "regional_manager_name", "relationship_manager_name", "assigned_by",
    "assigned_to", "resolved_by", "resolved_by_name", "customer_support_type",
    "agent_availability", "priority_level", "frt_breached", "tier_sla_breached",
)

EVENT_VIEW_COLUMNS = ("event_id",) + VIEW_COLUMNS + ("sla_seconds",)


def _with_details(tl: DataFrame, parts: DataFrame | None, tables: TicketTables) -> DataFrame:
    """Add ticket details to the result of :func:`timeline_in_parts`, repeating
    those of big tickets for each part."""
    details = ticket_details(tables.issue_tracker, tables.service_level_agreement, tables.schools, tables.users)
    if parts is None:
        return tl.join(details, tl["issue_tracker"] == details["_ticket_id"], "left")
    own = bounded_broadcast(parts.select(F.col("issue_tracker").alias("_big"), F.col(PART).alias("_big_part")))
    details = details.join(own, F.col("_ticket_id") == F.col("_big"), "left").withColumn("_ticket_part", F.coalesce("_big_part", F.lit(0))).drop("_big", "_big_part")
    return tl.join(details, (tl["issue_tracker"] == details["_ticket_id"]) & (tl[PART] == details["_ticket_part"]), "left")


def _view_columns(agent_name, agent_type, agent_availability) -> list:
    final = F.col("is_final_row") == 1
    return [
        F.col("issue_tracker"),
        tier_label("escalation_level").alias("escalation_level"),
        F.col("status").alias("timeline_status"),
        "event_timestamp", "first_response_timestamp", "resolution_timestamp",
        "work_duration_seconds", "frt_seconds", "time_in_tier_seconds",
        F.when(final, F.col("ticket_resolution_seconds")).alias("resolution_time_seconds"),
        F.when(final, F.col("ticket_closing_seconds")).alias("closing_time_seconds"),
        "issue_category", "product", "issue_status", "sub_module", "issue_title", "issue_type",
        "school_name", "region", "country", "county",
        F.coalesce("regional_manager_name", F.lit("")).alias("regional_manager_name"),
        F.coalesce("relationship_manager_name", F.lit("")).alias("relationship_manager_name"),
        "assigned_by", "assigned_to", "resolved_by",
        F.coalesce(agent_name, F.lit("")).alias("resolved_by_name"),
        agent_type.alias("customer_support_type"),
        agent_availability.alias("agent_availability"),
        "priority_level",
        breach_flag("frt_seconds", "sla_seconds").alias("frt_breached"),
        breach_flag("time_in_tier_seconds", "sla_seconds").alias("tier_sla_breached"),
    ]


def ticket_view_by_event(
    tables: TicketTables, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, with_keys: bool = False
) -> DataFrame:
    """One row per log event (repeated ids once) with response, tier, work,
    resolution and closing times, breach flags, ticket, client, manager and
    agent details, and the SLA allowance ``sla_seconds``.

    The agent is the one whose id equals ``resolved_by``, else the one equal
    to ``assigned_to``. Unknown tickets, SLAs, schools, users and agents leave
    NULL fields (names '') and never drop the event.

    ``with_keys=True`` appends the lookup keys the KPI tables group by:
    ``agent_id`` (the matched agent), ``school``, ``ticket_created_at``,
    ``stored_tier`` (the tier as logged, NULL kept) and
    ``next_in_progress_ts`` (when the event was next answered).
    """
    base = _with_details(*timeline_in_parts(tables.issue_timeline, bucket_seconds), tables)
    with_agents = attach_role_agents(base, agent_directory(tables.customer_support_agents, tables.users))
    use_rb = F.col("rb_agent_id").isNotNull()

    def pick(c):
        return F.when(use_rb, F.col(f"rb_{c}")).otherwise(F.col(f"to_{c}"))

    cols = _view_columns(pick("agent_name"), pick("agent_type"), pick("availability_status"))
    extra = []
    if with_keys:
        extra = [
            F.when(use_rb, F.col("rb_agent_id")).otherwise(F.col("to_agent_id")).alias("agent_id"),
            "school", "ticket_created_at",
            F.col("escalation_level").alias("stored_tier"),
            "next_in_progress_ts",
        ]
    return with_agents.select(F.col("id").alias("event_id"), *cols, "sla_seconds", *extra)


def log_of_waits(log: DataFrame) -> DataFrame:
    """The part of the log that decides whether waits breach: waits and responses."""
    return log.filter(is_wait("status") | is_response("status")).select(
        "id", "issue_tracker", "escalation_level", "status", "event_timestamp", "resolution_timestamp")


def wait_breaches(tables: TicketTables, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The waits of :func:`ticket_view_by_event` with their tier and breach
    flags only, computed from :func:`log_of_waits` without any other detail."""
    events = events_with_next_response(log_of_waits(tables.issue_timeline), bucket_seconds).filter(is_wait("status"))
    allowances = bounded_broadcast(sla_allowances(tables.service_level_agreement).select(F.col("id").alias("sla"), "sla_seconds"))
    tickets = tables.issue_tracker.select(F.col("id").alias("issue_tracker"), "sla").join(allowances, "sla", "left")
    return events.join(tickets, "issue_tracker", "left").select(
        F.col("id").alias("event_id"), "issue_tracker", tier_label("escalation_level").alias("escalation_level"),
        F.col("status").alias("timeline_status"),
        breach_flag(seconds_between("event_timestamp", "next_in_progress_ts"), "sla_seconds").alias("frt_breached"),
        breach_flag(seconds_between("event_timestamp", "next_resolution_ts"), "sla_seconds").alias("tier_sla_breached"))


def ticket_view(
    tables: TicketTables, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, with_created: bool = False
) -> DataFrame:
    """The faithful ticket view.

    Each event yields m x a rows: m log rows sharing its ticket and timestamp,
    each supplying ``assigned_by``, ``assigned_to`` and ``resolved_by`` (one
    all-NULL row when ticket or timestamp is NULL), times a agents whose id
    equals that row's ``assigned_to`` or ``resolved_by`` (one NULL agent when
    none does). The timeline is already dealt out by ticket, so tied events find
    each other there, and rows with all their details are not shuffled again.

    ``with_created=True`` appends ``ticket_created_at`` and the raw order
    keys ``_order_ticket`` / ``_order_ts`` used by exports.
    """
    assignment = ["assigned_by", "assigned_to", "resolved_by"]
    placed = F.col("issue_tracker").isNotNull() & F.col("event_timestamp").isNotNull()
    tl, parts = timeline_in_parts(tables.issue_timeline, bucket_seconds)
    at_once = Window.partitionBy("issue_tracker", *([] if parts is None else [PART]), "event_timestamp")
    tl = tl.withColumn(
        "_assignments", F.collect_list(F.when(placed, F.struct(*assignment))).over(at_once)).drop(*assignment)
    rows = _with_details(tl, parts, tables).withColumn("_assignment", F.explode_outer("_assignments")).select("*", "_assignment.*")
    with_agents = attach_role_agents(rows, agent_directory(tables.customer_support_agents, tables.users))
    same = F.col("to_agent_id") == F.col("rb_agent_id")
    matches = F.when(same, F.array(match_structs("to_", "both"))).otherwise(
        F.array_compact(F.array(match_structs("to_", "assigned_to"), match_structs("rb_", "resolved_by")))
    )
    exploded = with_agents.withColumn("_agent", F.explode_outer(matches))
    extra = []
    if with_created:
        extra = ["ticket_created_at", F.col("issue_tracker").alias("_order_ticket"),
                 F.col("event_timestamp").alias("_order_ts")]
    return exploded.select(
        *_view_columns(F.col("_agent.agent_name"), F.col("_agent.agent_type"), F.col("_agent.availability_status")),
        *extra,
    )
