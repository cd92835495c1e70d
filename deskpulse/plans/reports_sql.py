"""Reference SQL (DuckDB) for the reports over the source tables. Used by the
tests to check the Spark plans."""

from deskpulse.plans.views_sql import WAIT_LIST

_EV = "(SELECT * FROM issue_timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)"
_SLA_SECONDS = """CASE max_duration
    WHEN 'THIRTY_MINUTES' THEN 1800 WHEN 'ONE_HOUR' THEN 3600 WHEN 'FOUR_HOURS' THEN 14400
    WHEN 'ONE_DAY' THEN 86400 WHEN 'THREE_DAYS' THEN 259200 WHEN 'ONE_WEEK' THEN 604800 END::BIGINT"""

MONTHLY_TICKET_VOLUME_SQL = """
SELECT month, tickets, (rank() OVER (ORDER BY tickets DESC))::INTEGER AS volume_rank FROM (
    SELECT date_trunc('month', created_at)::DATE AS month, count(DISTINCT id) AS tickets
    FROM issue_tracker WHERE created_at IS NOT NULL GROUP BY 1)
"""

CREATION_HEATMAP_SQL = """
SELECT isodow(created_at)::INTEGER AS weekday, hour(created_at)::INTEGER AS hour, count(*) AS tickets
FROM issue_tracker WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

BUSIEST_SCHOOLS_SQL = """
SELECT row_number() OVER (ORDER BY c.tickets DESC, c.school)::INTEGER AS school_rank, c.school, s.school_name,
       c.tickets, c.tickets::DOUBLE / (SELECT count(*) FROM issue_tracker WHERE school IS NOT NULL) AS ticket_share
FROM (SELECT school, count(id) AS tickets FROM issue_tracker WHERE school IS NOT NULL GROUP BY school) c
LEFT JOIN schools s ON s.id = c.school
QUALIFY school_rank <= 20
"""

SLA_USAGE_REPORT_SQL = f"""
SELECT t.sla, count(*) AS tickets, bool_or(s.id IS NOT NULL) AS sla_exists, any_value(s.deleted) AS deleted,
       any_value({_SLA_SECONDS.replace('max_duration', 's.max_duration')}) AS sla_seconds
FROM issue_tracker t LEFT JOIN service_level_agreement s ON s.id = t.sla
GROUP BY t.sla
"""

SLOWEST_TICKETS_SQL = """
WITH m AS (
    SELECT issue_tracker,
           date_diff('second', min(CASE WHEN status = 'OPEN' THEN event_timestamp END),
                     max(CASE WHEN status = 'RESOLVED' THEN event_timestamp END)) AS resolution_time_seconds
    FROM issue_timeline WHERE issue_tracker IS NOT NULL GROUP BY issue_tracker
)
SELECT row_number() OVER (ORDER BY m.resolution_time_seconds DESC, m.issue_tracker)::INTEGER AS ticket_rank,
       m.issue_tracker, m.resolution_time_seconds, t.product, t.issue_type
FROM m LEFT JOIN issue_tracker t ON t.id = m.issue_tracker
WHERE m.resolution_time_seconds IS NOT NULL
QUALIFY ticket_rank <= 50
"""

STATUS_CROSSTAB_SQL = f"""
WITH latest AS (
    SELECT issue_tracker, arg_max(status, (event_timestamp, id)) AS latest_log_status
    FROM {_EV} WHERE issue_tracker IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY issue_tracker
)
SELECT t.status AS issue_status, l.latest_log_status, count(*) AS tickets
FROM issue_tracker t JOIN latest l ON l.issue_tracker = t.id GROUP BY 1, 2
"""

PRODUCT_CLIENT_SHARE_SQL = """
WITH lt AS (
    SELECT t.id, t.product, t.school FROM issue_tracker t
    WHERE t.id IN (SELECT issue_tracker FROM issue_timeline WHERE issue_tracker IS NOT NULL)
)
SELECT product, count(*) AS tickets, count(*)::DOUBLE / (SELECT count(*) FROM lt) AS ticket_share,
       count(DISTINCT school) AS clients,
       count(DISTINCT school)::DOUBLE / nullif((SELECT count(DISTINCT school) FROM lt), 0) AS client_share
FROM lt GROUP BY product
"""

TICKET_CREATION_DATES_SQL = f"""
SELECT e.id AS event_id, t.created_at AS ticket_creation_date, e.event_timestamp::DATE AS date_only
FROM {_EV} e LEFT JOIN issue_tracker t ON t.id = e.issue_tracker
"""

CREATION_BASED_DURATIONS_SQL = """
WITH m AS (
    SELECT issue_tracker, min(first_response_timestamp) AS fr,
           max(CASE WHEN status = 'RESOLVED' THEN event_timestamp END) AS resolved_time,
           max(CASE WHEN status = 'CLOSED' THEN event_timestamp END) AS closed_time
    FROM issue_timeline WHERE issue_tracker IS NOT NULL GROUP BY issue_tracker
)
SELECT t.id AS issue_tracker, date_diff('second', t.created_at, m.fr) AS frt_from_creation_seconds,
       date_diff('second', t.created_at, m.resolved_time) AS resolution_from_creation_seconds,
       date_diff('second', t.created_at, m.closed_time) AS closing_from_creation_seconds
FROM issue_tracker t LEFT JOIN m ON m.issue_tracker = t.id
"""

DAILY_OPEN_BACKLOG_SQL = """
WITH m AS (
    SELECT issue_tracker, min(CASE WHEN status = 'OPEN' THEN event_timestamp END) AS open_time,
           max(CASE WHEN status = 'CLOSED' THEN event_timestamp END) AS closed_time
    FROM issue_timeline WHERE issue_tracker IS NOT NULL GROUP BY issue_tracker
),
o AS (SELECT * FROM m WHERE open_time IS NOT NULL),
days AS (
    SELECT unnest(generate_series((SELECT min(open_time)::DATE FROM o), (SELECT max(open_time)::DATE FROM o),
                                  INTERVAL 1 DAY))::DATE AS day
)
SELECT d.day,
       (SELECT count(*) FROM o WHERE o.open_time::DATE = d.day) AS opened,
       (SELECT count(*) FROM o WHERE o.open_time < d.day + INTERVAL 1 DAY
            AND (o.closed_time IS NULL OR o.closed_time >= d.day + INTERVAL 1 DAY)) AS backlog
FROM days d
"""

AGENT_WORKLOAD_DAILY_SQL = f"""
SELECT assigned_to, event_timestamp::DATE AS day, count(DISTINCT id) AS events,
       count(DISTINCT issue_tracker) AS tickets, count(*) FILTER (WHERE status IN {WAIT_LIST}) AS waits
FROM {_EV} WHERE assigned_to IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT event_timestamp::DATE AS event_date, count(*) AS events,
       count(*) FILTER (WHERE date_diff('microsecond', event_timestamp, created_at) > 3600000000) AS late_events,
       floor(max(date_diff('microsecond', event_timestamp, created_at)) / 1000000)::BIGINT AS max_lag_seconds
FROM {_EV} WHERE event_timestamp IS NOT NULL GROUP BY 1
"""

GENERALIZE_PRODUCTS_SQL = """
SELECT t.id, t.product,
       CASE WHEN t.product IS NOT NULL THEN coalesce(g.generic_name, 'Other Product') END AS generic_product
FROM issue_tracker t LEFT JOIN product_generics g ON g.product = t.product
"""

PRIORITY_FROM_ISSUE_TYPE_SQL = """
SELECT id, issue_type,
       CASE WHEN issue_type IN ('Bug', 'Critical') THEN 'HIGH' WHEN issue_type = 'Feature Request' THEN 'MEDIUM'
       END AS derived_priority
FROM issue_tracker
"""

_FRT_TIT = f"""
cand AS (
    SELECT issue_tracker, escalation_level, event_timestamp AS at,
           CASE WHEN count(resolution_timestamp) = count(*) THEN min(resolution_timestamp) END AS res
    FROM issue_timeline
    WHERE status = 'IN_PROGRESS' AND issue_tracker IS NOT NULL
      AND escalation_level IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY 1, 2, 3
),
ev AS (SELECT * FROM {_EV}),
nxt AS (
    SELECT e.id, min(c.at) AS at FROM ev e JOIN cand c
      ON c.issue_tracker = e.issue_tracker AND c.escalation_level = e.escalation_level AND c.at >= e.event_timestamp
    GROUP BY e.id
),
sla AS (SELECT id, priority_level, {_SLA_SECONDS} AS sla_seconds FROM service_level_agreement),
fx AS (
    SELECT e.id AS event_id, e.status, e.escalation_level, sla.priority_level, sla.sla_seconds,
           CASE WHEN e.status IN {WAIT_LIST} THEN date_diff('second', e.event_timestamp, n.at) END AS frt_seconds,
           CASE WHEN e.status IN {WAIT_LIST} THEN date_diff('second', e.event_timestamp, c.res) END AS tit
    FROM ev e
    LEFT JOIN nxt n ON n.id = e.id
    LEFT JOIN cand c ON c.issue_tracker = e.issue_tracker AND c.escalation_level = e.escalation_level AND c.at = n.at
    LEFT JOIN issue_tracker t ON t.id = e.issue_tracker
    LEFT JOIN sla ON sla.id = t.sla
)
"""

EVENT_SLA_FLAGS_SQL = "WITH " + _FRT_TIT + """
SELECT event_id, priority_level, sla_seconds,
       CASE WHEN frt_seconds > sla_seconds THEN 1 ELSE 0 END AS frt_breached,
       CASE WHEN tit > sla_seconds THEN 1 ELSE 0 END AS tier_sla_breached
FROM fx
"""

PRIORITY_FRT_BREACH_SQL = "WITH " + _FRT_TIT + f"""
SELECT event_id, priority_level, frt_seconds, lim AS limit_seconds,
       CASE WHEN frt_seconds > lim THEN 1 ELSE 0 END AS breached
FROM (SELECT *, CASE priority_level WHEN 'HIGH' THEN 3600 WHEN 'MEDIUM' THEN 14400 WHEN 'LOW' THEN 86400
                END::BIGINT AS lim FROM fx WHERE status IN {WAIT_LIST})
"""

TIER_POLICY_BREACHES_SQL = "WITH " + _FRT_TIT + f"""
, pol AS (
    SELECT escalation_level, priority_level, min({_SLA_SECONDS}) AS policy_seconds
    FROM tier_sla_policy GROUP BY 1, 2
)
SELECT fx.event_id, pol.policy_seconds,
       CASE WHEN fx.frt_seconds > pol.policy_seconds THEN 1 ELSE 0 END AS frt_breached,
       CASE WHEN fx.tit > pol.policy_seconds THEN 1 ELSE 0 END AS tier_sla_breached
FROM fx LEFT JOIN pol ON pol.escalation_level = fx.escalation_level AND pol.priority_level = fx.priority_level
WHERE fx.status IN {WAIT_LIST}
"""

UNANSWERED_WAITS_SQL = "WITH " + _FRT_TIT + f"""
SELECT coalesce(e.escalation_level, 'UNGROUPED') AS escalation_level, count(*) AS waits,
       count(*) FILTER (WHERE n.at IS NULL) AS unanswered,
       count(*) FILTER (WHERE n.at IS NULL)::DOUBLE / count(*) AS unanswered_share
FROM ev e LEFT JOIN nxt n ON n.id = e.id WHERE e.status IN {WAIT_LIST} GROUP BY 1
"""

ORPHAN_REFERENCES_SQL = f"""
WITH ev AS (SELECT * FROM {_EV}),
links AS (
    SELECT 'issue_timeline.issue_tracker' AS link, issue_tracker AS v,
           issue_tracker IN (SELECT id FROM issue_tracker) AS hit FROM ev
    UNION ALL SELECT 'issue_timeline.assigned_by', assigned_by, assigned_by IN (SELECT id FROM customer_support_agents) FROM ev
    UNION ALL SELECT 'issue_timeline.assigned_to', assigned_to, assigned_to IN (SELECT id FROM customer_support_agents) FROM ev
    UNION ALL SELECT 'issue_timeline.resolved_by', resolved_by, resolved_by IN (SELECT id FROM customer_support_agents) FROM ev
    UNION ALL SELECT 'issue_tracker.sla', sla, sla IN (SELECT id FROM service_level_agreement) FROM issue_tracker
    UNION ALL SELECT 'issue_tracker.school', school, school IN (SELECT id FROM schools) FROM issue_tracker
    UNION ALL SELECT 'issue_tracker.created_by_id', created_by_id, created_by_id IN (SELECT id FROM users) FROM issue_tracker
    UNION ALL SELECT 'customer_support_agents.agent', agent, agent IN (SELECT id FROM users) FROM customer_support_agents
    UNION ALL SELECT 'schools.relationship_manager', relationship_manager, relationship_manager IN (SELECT id FROM users) FROM schools
    UNION ALL SELECT 'schools.regional_manager', regional_manager, regional_manager IN (SELECT id FROM users) FROM schools
)
SELECT link, count(v) AS checked_rows, count(v) FILTER (WHERE NOT hit) AS orphan_rows,
       count(DISTINCT v) FILTER (WHERE NOT hit) AS orphan_values
FROM links GROUP BY link
"""

TIMELINE_QUALITY_REPORT_SQL = f"""
WITH ev AS (SELECT * FROM {_EV}),
agents AS (SELECT id FROM customer_support_agents),
fails AS (
    SELECT 'null_ticket' AS check_name, count(*) AS n FROM ev WHERE issue_tracker IS NULL
    UNION ALL SELECT 'null_timestamp', count(*) FROM ev WHERE event_timestamp IS NULL
    UNION ALL SELECT 'unknown_status', count(*) FROM ev
        WHERE status IS NULL OR status NOT IN ('OPEN', 'TRIAGE', 'ON_STANDBY', 'ESCALATED', 'IN_PROGRESS',
                                               'RESOLVED', 'CLOSED')
    UNION ALL SELECT 'unknown_tier', count(*) FROM ev
        WHERE escalation_level IS NOT NULL AND escalation_level NOT IN ('Tier 1', 'Tier 2', 'Tier 3')
    UNION ALL SELECT 'unknown_ticket', count(*) FROM ev
        WHERE issue_tracker IS NOT NULL AND issue_tracker NOT IN (SELECT id FROM issue_tracker)
    UNION ALL SELECT 'unknown_agent', count(*) FROM ev
        WHERE (assigned_by IS NOT NULL AND assigned_by NOT IN (SELECT id FROM agents))
           OR (assigned_to IS NOT NULL AND assigned_to NOT IN (SELECT id FROM agents))
           OR (resolved_by IS NOT NULL AND resolved_by NOT IN (SELECT id FROM agents))
    UNION ALL SELECT 'resolution_before_event', count(*) FROM ev WHERE resolution_timestamp < event_timestamp
    UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM issue_timeline) - (SELECT count(DISTINCT id) FROM issue_timeline)
)
SELECT check_name, n AS failed_rows FROM fails
"""

REPORT_REFERENCE_SQL = {
}

REOPEN_RATE_BY_PRODUCT_SQL = f"""
WITH ev AS (SELECT * FROM {_EV} WHERE issue_tracker IS NOT NULL AND event_timestamp IS NOT NULL),
marked AS (
    SELECT *, max(CASE WHEN status IN ('RESOLVED', 'CLOSED') THEN 1 ELSE 0 END) OVER (
        PARTITION BY issue_tracker ORDER BY event_timestamp, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended_before
    FROM ev
),
per_ticket AS (
    SELECT issue_tracker, max(CASE WHEN status = 'OPEN' AND ended_before = 1 THEN 1 ELSE 0 END) AS reopened
    FROM marked GROUP BY issue_tracker
    HAVING max(CASE WHEN status IN ('RESOLVED', 'CLOSED') THEN 1 ELSE 0 END) = 1
)
SELECT t.product, count(*) AS ended_tickets, sum(p.reopened)::BIGINT AS reopened_tickets,
       sum(p.reopened)::DOUBLE / count(*) AS reopen_rate
FROM per_ticket p LEFT JOIN issue_tracker t ON t.id = p.issue_tracker
GROUP BY t.product
"""

FIRST_CONTACT_RESOLUTION_SQL = f"""
WITH ev AS (SELECT * FROM {_EV} WHERE issue_tracker IS NOT NULL AND event_timestamp IS NOT NULL),
ordered AS (
    SELECT *, first_value(escalation_level) OVER w AS first_tier,
           min(CASE WHEN status = 'RESOLVED' THEN rn END) OVER (PARTITION BY issue_tracker) AS resolved_rn,
           rn
    FROM (SELECT *, row_number() OVER (PARTITION BY issue_tracker ORDER BY event_timestamp, id) AS rn FROM ev)
    WINDOW w AS (PARTITION BY issue_tracker ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
per_ticket AS (
    SELECT issue_tracker, any_value(first_tier) AS first_tier,
           max(CASE WHEN rn < resolved_rn AND escalation_level IS DISTINCT FROM first_tier THEN 1 ELSE 0 END) AS moved
    FROM ordered WHERE resolved_rn IS NOT NULL GROUP BY issue_tracker
)
SELECT t.product, coalesce(p.first_tier, 'UNGROUPED') AS first_tier, count(*) AS resolved_tickets,
       count(*) FILTER (WHERE p.moved = 0) AS first_contact_resolved,
       count(*) FILTER (WHERE p.moved = 0)::DOUBLE / count(*) AS first_contact_share
FROM per_ticket p LEFT JOIN issue_tracker t ON t.id = p.issue_tracker
GROUP BY 1, 2
"""

LOAD_TICKET_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("issue_timeline", "issue_tracker", "service_level_agreement", "customer_support_agents", "users",
              "schools")
)
