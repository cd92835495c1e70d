"""Lookups that attach service-level, ticket, client and agent details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.status import decode_sla_label
from deskpulse.functions.text import full_name
from deskpulse.operators.broadcast import bounded_broadcast


def sla_allowances(sla: DataFrame) -> DataFrame:
    """Each service-level agreement with its duration label decoded to
    seconds. Deleted agreements are kept: tickets still reference them."""
    return sla.select(
        "id", "priority_level", "max_duration", "deleted",
        decode_sla_label("max_duration").alias("sla_seconds"),
    )


def person_names(users: DataFrame) -> DataFrame:
    """``(id, name)`` with first, last and sur name joined by spaces."""
    return users.select("id", full_name("first_name", "last_name", "sur_name").alias("name"))


def school_contacts(schools: DataFrame, users: DataFrame) -> DataFrame:
    """Each school with its region, country and the full names of its
    relationship and regional managers ('' when the person is unknown)."""
    names = person_names(users)
    rel = names.select(F.col("id").alias("_rel_id"), F.col("name").alias("_rel_name"))
    reg = names.select(F.col("id").alias("_reg_id"), F.col("name").alias("_reg_name"))
    return (
        schools.join(rel, schools["relationship_manager"] == rel["_rel_id"], "left")
        .join(reg, schools["regional_manager"] == reg["_reg_id"], "left")
        .select(
            "id", "school_name", "region_name", "country_name",
            F.coalesce("_rel_name", F.lit("")).alias("relationship_manager_name"),
            F.coalesce("_reg_name", F.lit("")).alias("regional_manager_name"),
        )
    )


def agent_directory(agents: DataFrame, users: DataFrame) -> DataFrame:
    """Each support agent with the full name of its user ('' if unknown).

    One row per agent (user ids are unique), so the directory is marked for
    broadcast when the agent table passes the size check.
    """
    names = person_names(users)
    directory = agents.join(names.withColumnRenamed("id", "_user_id"),
                            agents["agent"] == F.col("_user_id"), "left").select(
        F.col("id").alias("agent_id"),
        F.coalesce("name", F.lit("")).alias("agent_name"),
        F.col("type").alias("agent_type"),
        "availability_status",
    )
    return bounded_broadcast(directory, bound_by=agents)


def ticket_details(tickets: DataFrame, sla: DataFrame, schools: DataFrame, users: DataFrame) -> DataFrame:
    """Ticket master rows with their SLA priority and allowance and their
    school's name, geography and managers, one row per ticket.

    The SLA list is broadcast after a size check; schools join by key.
    """
    allow = bounded_broadcast(sla_allowances(sla).select(
        F.col("id").alias("_sla_id"), "priority_level", "sla_seconds"))
    contacts = school_contacts(schools, users).withColumnRenamed("id", "_school_id")
    return (
        tickets.join(allow, tickets["sla"] == F.col("_sla_id"), "left")
        .join(contacts, tickets["school"] == F.col("_school_id"), "left")
        .select(
            F.col("id").alias("_ticket_id"),
            "issue_category", "product",
            F.col("status").alias("issue_status"),
            "sub_module",
            F.col("title").alias("issue_title"),
            "issue_type", "school", "sla",
            F.col("created_at").alias("ticket_created_at"),
            "priority_level", "sla_seconds",
            "school_name",
            F.col("region_name").alias("region"),
            F.col("country_name").alias("country"),
            F.col("country_name").alias("county"),
            "regional_manager_name", "relationship_manager_name",
        )
    )


def _prefixed(directory: DataFrame, prefix: str) -> DataFrame:
    return directory.select(*[F.col(c).alias(f"{prefix}{c}") for c in directory.columns])


def match_structs(prefix: str, role) -> "F.Column":
    """The matched agent of one role as a struct, NULL when unmatched."""
    return F.when(
        F.col(f"{prefix}agent_id").isNotNull(),
        F.struct(
            F.col(f"{prefix}agent_id").alias("agent_id"),
            (role if not isinstance(role, str) else F.lit(role)).alias("matched_as"),
            F.col(f"{prefix}agent_name").alias("agent_name"),
            F.col(f"{prefix}agent_type").alias("agent_type"),
            F.col(f"{prefix}availability_status").alias("availability_status"),
        ),
    )


def attach_role_agents(events: DataFrame, directory: DataFrame) -> DataFrame:
    """Join the agent directory twice, by ``assigned_to`` (prefix ``to_``) and
    by ``resolved_by`` (prefix ``rb_``). Both joins are broadcast hash joins
    after a size check, so the events are not shuffled; they replace the
    OR-join of the two roles, which Spark would run as a nested loop. The
    directory comes from :func:`agent_directory`, which marks it for
    broadcast after its size check."""
    d_to = _prefixed(directory, "to_")
    d_rb = _prefixed(directory, "rb_")
    return events.join(d_to, events["assigned_to"] == d_to["to_agent_id"], "left").join(
        d_rb, events["resolved_by"] == d_rb["rb_agent_id"], "left"
    )


def event_agent_matches(log: DataFrame, agents: DataFrame, users: DataFrame) -> DataFrame:
    """One row per event and agent named as its assignee or resolver, with
    ``matched_as`` 'assigned_to', 'resolved_by' or 'both'. Events naming no
    known agent give no row."""
    from deskpulse.operators.timeline import dedupe_log

    ev = dedupe_log(log).select("id", "assigned_to", "resolved_by")
    x = attach_role_agents(ev, agent_directory(agents, users))
    same = F.col("to_agent_id") == F.col("rb_agent_id")
    matches = F.when(same, F.array(match_structs("to_", "both"))).otherwise(
        F.array_compact(F.array(match_structs("to_", "assigned_to"), match_structs("rb_", "resolved_by")))
    )
    return x.select(F.col("id").alias("event_id"), F.explode(matches).alias("m")).select(
        "event_id", "m.agent_id", "m.matched_as", "m.agent_name", "m.agent_type", "m.availability_status"
    )
