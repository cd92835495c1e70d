"""Reference SQL (DuckDB) for the ticket views, written independently of the
DataFrame plans: a range join for the next response, a correlated maximum
for final rows and a real OR join for agents. Used by the tests to check the
Spark plans."""

WAIT_LIST = "('OPEN', 'ESCALATED', 'ON_STANDBY', 'TRIAGE')"

# Common table expressions ending in ``event_view``: one row per log id with
# every ticket_view_by_event column plus ``agent_id`` and ``school``.
EVENT_VIEW_CTES = f"""
WITH ev AS (
    SELECT * FROM issue_timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
cand AS (
    SELECT issue_tracker, escalation_level, event_timestamp AS at,
           CASE WHEN count(resolution_timestamp) = count(*) THEN min(resolution_timestamp) END AS res
    FROM issue_timeline
    WHERE status = 'IN_PROGRESS' AND issue_tracker IS NOT NULL
      AND escalation_level IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY issue_tracker, escalation_level, event_timestamp
),
nxt AS (
    SELECT e.id, min(c.at) AS at
    FROM ev e JOIN cand c
      ON c.issue_tracker = e.issue_tracker AND c.escalation_level = e.escalation_level
     AND c.at >= e.event_timestamp
    GROUP BY e.id
),
ms AS (
    SELECT issue_tracker,
           min(CASE WHEN status = 'OPEN' THEN event_timestamp END) AS open_time,
           max(CASE WHEN status = 'RESOLVED' THEN event_timestamp END) AS resolved_time,
           max(CASE WHEN status = 'CLOSED' THEN event_timestamp END) AS closed_time,
           max(event_timestamp) AS last_ts
    FROM issue_timeline WHERE issue_tracker IS NOT NULL GROUP BY issue_tracker
),
sla AS (
    SELECT id, priority_level,
           CASE max_duration
               WHEN 'THIRTY_MINUTES' THEN 1800 WHEN 'ONE_HOUR' THEN 3600 WHEN 'FOUR_HOURS' THEN 14400
               WHEN 'ONE_DAY' THEN 86400 WHEN 'THREE_DAYS' THEN 259200 WHEN 'ONE_WEEK' THEN 604800
           END::BIGINT AS sla_seconds
    FROM service_level_agreement
),
person AS (SELECT id, concat_ws(' ', first_name, last_name, sur_name) AS name FROM users),
agent AS (
    SELECT a.id, coalesce(p.name, '') AS name, a.type, a.availability_status
    FROM customer_support_agents a LEFT JOIN person p ON p.id = a.agent
),
timeline AS (
    SELECT e.*, n.at AS next_ts, c.res AS next_res, ms.open_time, ms.resolved_time, ms.closed_time,
           CASE WHEN e.status IN {WAIT_LIST} THEN date_diff('second', e.event_timestamp, n.at) END AS frt_seconds,
           CASE WHEN e.status IN {WAIT_LIST} THEN date_diff('second', e.event_timestamp, c.res) END
               AS time_in_tier_seconds,
           CASE WHEN e.status = 'IN_PROGRESS' AND e.resolution_timestamp IS NOT NULL
                THEN date_diff('second', e.event_timestamp, e.resolution_timestamp) END AS work_duration_seconds,
           CASE WHEN e.issue_tracker IS NOT NULL AND e.event_timestamp = ms.last_ts THEN 1 ELSE 0 END
               AS is_final_row
    FROM ev e
    LEFT JOIN nxt n ON n.id = e.id
    LEFT JOIN cand c ON c.issue_tracker = e.issue_tracker AND c.escalation_level = e.escalation_level
                    AND c.at = n.at
    LEFT JOIN ms ON ms.issue_tracker = e.issue_tracker
),
event_view AS (
    SELECT t.id AS event_id, t.issue_tracker, coalesce(t.escalation_level, 'UNGROUPED') AS escalation_level,
           t.status AS timeline_status, t.event_timestamp, t.first_response_timestamp, t.resolution_timestamp,
           t.work_duration_seconds, t.frt_seconds, t.time_in_tier_seconds,
           CASE WHEN t.is_final_row = 1 THEN date_diff('second', t.open_time, t.resolved_time) END
               AS resolution_time_seconds,
           CASE WHEN t.is_final_row = 1 THEN date_diff('second', t.resolved_time, t.closed_time) END
               AS closing_time_seconds,
           it.issue_category, it.product, it.status AS issue_status, it.sub_module, it.title AS issue_title,
           it.issue_type, s.school_name, s.region_name AS region, s.country_name AS country,
           s.country_name AS county,
           coalesce(rg.name, '') AS regional_manager_name, coalesce(rl.name, '') AS relationship_manager_name,
           t.assigned_by, t.assigned_to, t.resolved_by,
           coalesce(CASE WHEN ar.id IS NOT NULL THEN ar.name ELSE aa.name END, '') AS resolved_by_name,
           CASE WHEN ar.id IS NOT NULL THEN ar.type ELSE aa.type END AS customer_support_type,
           CASE WHEN ar.id IS NOT NULL THEN ar.availability_status ELSE aa.availability_status END
               AS agent_availability,
           sla.priority_level,
           CASE WHEN t.frt_seconds > sla.sla_seconds THEN 1 ELSE 0 END AS frt_breached,
           CASE WHEN t.time_in_tier_seconds > sla.sla_seconds THEN 1 ELSE 0 END AS tier_sla_breached,
           sla.sla_seconds,
           CASE WHEN ar.id IS NOT NULL THEN ar.id ELSE aa.id END AS agent_id,
           it.school
    FROM timeline t
    LEFT JOIN issue_tracker it ON it.id = t.issue_tracker
    LEFT JOIN sla ON sla.id = it.sla
    LEFT JOIN schools s ON s.id = it.school
    LEFT JOIN person rl ON rl.id = s.relationship_manager
    LEFT JOIN person rg ON rg.id = s.regional_manager
    LEFT JOIN agent ar ON ar.id = t.resolved_by
    LEFT JOIN agent aa ON aa.id = t.assigned_to
)
"""

EVENT_VIEW_COLUMN_LIST = """event_id, issue_tracker, escalation_level, timeline_status, event_timestamp,
    first_response_timestamp, resolution_timestamp, work_duration_seconds, frt_seconds, time_in_tier_seconds,
    resolution_time_seconds, closing_time_seconds, issue_category, product, issue_status, sub_module,
    issue_title, issue_type, school_name, region, country, county, regional_manager_name,
    relationship_manager_name, assigned_by, assigned_to, resolved_by, resolved_by_name, customer_support_type,
    agent_availability, priority_level, frt_breached, tier_sla_breached, sla_seconds"""

TICKET_VIEW_BY_EVENT_SQL = EVENT_VIEW_CTES + f"SELECT {EVENT_VIEW_COLUMN_LIST} FROM event_view"

# The faithful view: a self-join on (ticket, timestamp) for assignments and
# an OR join to the agents.
TICKET_VIEW_SQL = EVENT_VIEW_CTES + """
, assign AS (
    SELECT issue_tracker, event_timestamp, assigned_by, assigned_to, resolved_by FROM ev
)
SELECT v.issue_tracker, v.escalation_level, v.timeline_status, v.event_timestamp, v.first_response_timestamp,
       v.resolution_timestamp, v.work_duration_seconds, v.frt_seconds, v.time_in_tier_seconds,
       v.resolution_time_seconds, v.closing_time_seconds, v.issue_category, v.product, v.issue_status,
       v.sub_module, v.issue_title, v.issue_type, v.school_name, v.region, v.country, v.county,
       v.regional_manager_name, v.relationship_manager_name,
       x.assigned_by, x.assigned_to, x.resolved_by,
       coalesce(ag.name, '') AS resolved_by_name, ag.type AS customer_support_type,
       ag.availability_status AS agent_availability, v.priority_level, v.frt_breached, v.tier_sla_breached
FROM event_view v
LEFT JOIN assign x ON x.issue_tracker = v.issue_tracker AND x.event_timestamp = v.event_timestamp
LEFT JOIN agent ag ON ag.id = x.assigned_to OR ag.id = x.resolved_by
"""

_TEXT_COLUMNS = """issue_tracker, escalation_level, timeline_status, event_timestamp, first_response_timestamp,
    resolution_timestamp, work_duration_seconds, frt_seconds, time_in_tier_seconds, resolution_time_seconds,
    closing_time_seconds, issue_category, product, issue_status, sub_module, issue_title, issue_type,
    school_name, region, country, county, regional_manager_name, relationship_manager_name, assigned_by,
    assigned_to, resolved_by, resolved_by_name, customer_support_type, agent_availability, priority_level,
    frt_breached, tier_sla_breached, date_only, ticket_creation_date"""
_TIMESTAMP_TEXT = {"event_timestamp", "first_response_timestamp", "resolution_timestamp", "date_only",
                   "ticket_creation_date"}


def _as_text(c: str) -> str:
    if c in _TIMESTAMP_TEXT:
        return f"coalesce(strftime({c}, '%d/%m/%Y %H:%M:%S'), '') AS {c}"
    return f"coalesce(CAST({c} AS VARCHAR), '') AS {c}"


# The faithful view as the text extract: the view plus the event's midnight
# and the ticket's creation time, every value as text, NULL as ''.
VIEW_EXTRACT_EXPORT_SQL = (
    "WITH v AS (" + TICKET_VIEW_SQL.replace(
        "v.priority_level, v.frt_breached, v.tier_sla_breached\nFROM event_view v",
        "v.priority_level, v.frt_breached, v.tier_sla_breached, "
        "date_trunc('day', v.event_timestamp) AS date_only, itc.created_at AS ticket_creation_date\n"
        "FROM event_view v LEFT JOIN issue_tracker itc ON itc.id = v.issue_tracker")
    + ") SELECT " + ", ".join(_as_text(c.strip()) for c in _TEXT_COLUMNS.split(",")) + " FROM v"
)
