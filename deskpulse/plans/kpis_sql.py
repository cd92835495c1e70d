"""Reference SQL (DuckDB) for the KPI tables, over the independent event view
of :mod:`deskpulse.plans.views_sql`. Used by the tests to check the Spark plans."""

from deskpulse.plans.views_sql import EVENT_VIEW_CTES, WAIT_LIST

_W = f"timeline_status IN {WAIT_LIST}"


def _over_view(body: str) -> str:
    return EVENT_VIEW_CTES + body


TIER_RESPONSE_SUMMARY_SQL = _over_view(f"""
SELECT escalation_level, count(*) AS waits, count(frt_seconds) AS answered, avg(frt_seconds) AS mean_frt_seconds,
       count(*) FILTER (WHERE frt_breached = 1)::DOUBLE / count(*) AS frt_breach_rate
FROM event_view WHERE {_W} GROUP BY escalation_level
""")

SLA_BREACH_RATE_SQL = _over_view(f"""
SELECT count(*) AS tier_events, count(*) FILTER (WHERE tier_sla_breached = 1) AS tier_breaches,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE tier_sla_breached = 1)::DOUBLE / count(*) END
           AS breach_rate
FROM event_view WHERE {_W}
""")

FRT_BREACH_RATE_SQL = _over_view(f"""
SELECT count(*) AS tier_events, count(*) FILTER (WHERE frt_breached = 1) AS frt_breaches,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE frt_breached = 1)::DOUBLE / count(*) END
           AS frt_breach_rate,
       count(*) FILTER (WHERE frt_seconds IS NULL) AS unanswered
FROM event_view WHERE {_W}
""")

MEAN_FIRST_RESPONSE_SQL = _over_view(f"""
SELECT timeline_status, count(frt_seconds) AS answered, avg(frt_seconds) AS mean_frt_seconds
FROM event_view WHERE {_W} GROUP BY timeline_status
""")

MEAN_TOTAL_TIER_TIME_SQL = _over_view(f"""
SELECT count(*) AS tickets, avg(total) AS mean_seconds FROM (
    SELECT issue_tracker, sum(time_in_tier_seconds) AS total FROM event_view
    WHERE {_W} AND issue_tracker IS NOT NULL GROUP BY issue_tracker
) WHERE total IS NOT NULL
""")

MEAN_RESOLUTION_TIME_SQL = _over_view("""
SELECT count(*) AS tickets, avg(v) AS mean_seconds FROM (
    SELECT issue_tracker, max(resolution_time_seconds) AS v FROM event_view
    WHERE issue_tracker IS NOT NULL GROUP BY issue_tracker
) WHERE v IS NOT NULL
""")

MEAN_CLOSING_TIME_SQL = _over_view("""
SELECT count(*) AS tickets, avg(v) AS mean_seconds FROM (
    SELECT issue_tracker, max(closing_time_seconds) AS v FROM event_view
    WHERE issue_tracker IS NOT NULL GROUP BY issue_tracker
) WHERE v IS NOT NULL
""")

BREACH_RATES_BY_TIER_SQL = _over_view(f"""
SELECT escalation_level, count(*) AS tier_events,
       count(*) FILTER (WHERE frt_breached = 1) AS frt_breaches,
       count(*) FILTER (WHERE tier_sla_breached = 1) AS tier_breaches,
       count(*) FILTER (WHERE frt_breached = 1)::DOUBLE / count(*) AS frt_breach_rate,
       count(*) FILTER (WHERE tier_sla_breached = 1)::DOUBLE / count(*) AS tier_breach_rate
FROM event_view WHERE {_W} GROUP BY escalation_level
""")

ESCALATION_FUNNEL_SQL = _over_view("""
SELECT escalation_level, count(DISTINCT issue_tracker) AS tickets_reached,
       (SELECT count(DISTINCT issue_tracker) FROM event_view) AS total_tickets,
       count(DISTINCT issue_tracker)::DOUBLE
           / nullif((SELECT count(DISTINCT issue_tracker) FROM event_view), 0) AS reach_share
FROM event_view GROUP BY escalation_level
""")

TIER_BOTTLENECKS_SQL = _over_view(f"""
SELECT escalation_level, count(time_in_tier_seconds) AS measured,
       avg(time_in_tier_seconds) AS mean_time_in_tier_seconds
FROM event_view WHERE {_W} GROUP BY escalation_level
""")

ISSUE_TYPE_MIX_SQL = _over_view("""
SELECT issue_type, count(DISTINCT issue_tracker) AS tickets,
       count(DISTINCT issue_tracker)::DOUBLE
           / (SELECT count(DISTINCT issue_tracker) FROM event_view) AS ticket_share
FROM event_view WHERE issue_tracker IS NOT NULL GROUP BY issue_type
""")

PRODUCT_VOLUME_SHARE_SQL = _over_view("""
, p AS (
    SELECT product, count(DISTINCT issue_tracker) AS tickets,
           count(DISTINCT issue_tracker)::DOUBLE
               / (SELECT count(DISTINCT issue_tracker) FROM event_view) AS ticket_share
    FROM event_view WHERE issue_tracker IS NOT NULL GROUP BY product
)
SELECT product, tickets, ticket_share,
       row_number() OVER (ORDER BY tickets, product NULLS FIRST)::INTEGER AS volume_order,
       sum(ticket_share) OVER (ORDER BY tickets, product NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM p
""")

PRIORITY_PROFILE_SQL = _over_view(f"""
, t AS (
    SELECT issue_tracker, any_value(priority_level) AS priority_level, max(resolution_time_seconds) AS res
    FROM event_view WHERE issue_tracker IS NOT NULL GROUP BY issue_tracker
),
bt AS (SELECT priority_level, count(*) AS tickets, avg(res) AS mean_resolution_seconds FROM t GROUP BY 1),
bw AS (
    SELECT priority_level, count(*) AS tier_events,
           count(*) FILTER (WHERE frt_breached = 1)::DOUBLE / count(*) AS frt_breach_rate,
           count(*) FILTER (WHERE tier_sla_breached = 1)::DOUBLE / count(*) AS tier_breach_rate,
           avg(frt_seconds) AS mean_frt_seconds
    FROM event_view WHERE {_W} GROUP BY 1
)
SELECT coalesce(bt.priority_level, bw.priority_level) AS priority_level, coalesce(bt.tickets, 0) AS tickets,
       coalesce(bt.tickets, 0)::DOUBLE / nullif((SELECT count(*) FROM t), 0) AS ticket_share,
       coalesce(bw.tier_events, 0) AS tier_events, bw.frt_breach_rate, bw.tier_breach_rate,
       bw.mean_frt_seconds, bt.mean_resolution_seconds
FROM bt FULL JOIN bw ON bt.priority_level IS NOT DISTINCT FROM bw.priority_level
""")

BREACH_OVERSHOOT_SQL = _over_view(f"""
, o AS (
    SELECT 'frt' AS kind, frt_seconds - sla_seconds AS over FROM event_view WHERE {_W} AND frt_breached = 1
    UNION ALL
    SELECT 'tier', time_in_tier_seconds - sla_seconds FROM event_view WHERE {_W} AND tier_sla_breached = 1
),
k AS (SELECT * FROM (VALUES ('frt'), ('tier')) t(kind))
SELECT k.kind, count(o.over) AS breaches, avg(o.over) AS mean_overshoot_seconds,
       quantile_cont(o.over, 0.5) AS median_overshoot_seconds, max(o.over) AS max_overshoot_seconds
FROM k LEFT JOIN o ON o.kind = k.kind GROUP BY k.kind
""")

WORST_BREACHES_SQL = _over_view(f"""
SELECT row_number() OVER (ORDER BY overshoot_seconds DESC, event_id)::INTEGER AS breach_rank,
       event_id, issue_tracker, escalation_level, overshoot_seconds
FROM (SELECT event_id, issue_tracker, escalation_level, time_in_tier_seconds - sla_seconds AS overshoot_seconds
      FROM event_view WHERE {_W} AND tier_sla_breached = 1)
QUALIFY breach_rank <= 100
""")

MONTHLY_BREACH_TREND_SQL = _over_view(f"""
SELECT date_trunc('month', event_timestamp)::DATE AS month, count(*) AS tier_events,
       count(*) FILTER (WHERE frt_breached = 1)::DOUBLE / count(*) AS frt_breach_rate,
       count(*) FILTER (WHERE tier_sla_breached = 1)::DOUBLE / count(*) AS tier_breach_rate
FROM event_view WHERE {_W} AND event_timestamp IS NOT NULL GROUP BY 1
""")

TIER_PRIORITY_BREACH_MATRIX_SQL = _over_view(f"""
SELECT escalation_level, priority_level, count(*) AS tier_events,
       count(*) FILTER (WHERE frt_breached = 1)::DOUBLE / count(*) AS frt_breach_rate,
       count(*) FILTER (WHERE tier_sla_breached = 1)::DOUBLE / count(*) AS tier_breach_rate,
       avg(time_in_tier_seconds) AS mean_time_in_tier_seconds
FROM event_view WHERE {_W} GROUP BY 1, 2
""")

STAFFING_BREACH_PROFILE_SQL = _over_view(f"""
SELECT customer_support_type, agent_availability, count(*) AS waits,
       count(*) FILTER (WHERE frt_breached = 1)::DOUBLE / count(*) AS frt_breach_rate,
       count(*) FILTER (WHERE tier_sla_breached = 1)::DOUBLE / count(*) AS tier_breach_rate,
       avg(frt_seconds) AS mean_frt_seconds
FROM event_view WHERE {_W} GROUP BY 1, 2
""")

SCHOOL_SLA_SCORECARD_SQL = _over_view(f"""
, t AS (
    SELECT issue_tracker, any_value(school) AS school, max(resolution_time_seconds) AS res
    FROM event_view WHERE issue_tracker IS NOT NULL AND school IS NOT NULL GROUP BY issue_tracker
),
r AS (
    SELECT school, count(*) FILTER (WHERE {_W}) AS tier_events,
           count(*) FILTER (WHERE {_W} AND frt_breached = 1) AS fb,
           count(*) FILTER (WHERE {_W} AND tier_sla_breached = 1) AS tb
    FROM event_view WHERE school IS NOT NULL GROUP BY school
)
SELECT r.school, s.school_name, coalesce(tt.tickets, 0) AS tickets, r.tier_events,
       r.fb::DOUBLE / nullif(r.tier_events, 0) AS frt_breach_rate,
       r.tb::DOUBLE / nullif(r.tier_events, 0) AS tier_breach_rate, tt.mean_resolution_seconds
FROM r
LEFT JOIN (SELECT school, count(*) AS tickets, avg(res) AS mean_resolution_seconds FROM t GROUP BY 1) tt
       ON tt.school = r.school
LEFT JOIN schools s ON s.id = r.school
""")

AGENT_PERFORMANCE_SQL = _over_view(f"""
SELECT agent_id, any_value(resolved_by_name) AS agent_name, count(*) AS events,
       count(DISTINCT issue_tracker) AS tickets, count(*) FILTER (WHERE {_W}) AS tier_events,
       (count(*) FILTER (WHERE {_W} AND frt_breached = 1))::DOUBLE / nullif(count(*) FILTER (WHERE {_W}), 0)
           AS frt_breach_rate,
       (count(*) FILTER (WHERE {_W} AND tier_sla_breached = 1))::DOUBLE
           / nullif(count(*) FILTER (WHERE {_W}), 0) AS tier_breach_rate,
       avg(work_duration_seconds) AS mean_work_seconds
FROM event_view WHERE agent_id IS NOT NULL GROUP BY agent_id
""")

GEOGRAPHY_ROLLUP_SQL = _over_view(f"""
SELECT region, country, grouping(region, country)::INTEGER AS rollup_level,
       count(DISTINCT issue_tracker) AS tickets, count(*) FILTER (WHERE {_W}) AS waits,
       (count(*) FILTER (WHERE {_W} AND tier_sla_breached = 1))::DOUBLE
           / nullif(count(*) FILTER (WHERE {_W}), 0) AS tier_breach_rate
FROM event_view GROUP BY ROLLUP (region, country)
""")

DRILL_DOWN_CUBE_SQL = _over_view(f"""
SELECT region, product, agent_id, grouping(region, product, agent_id)::INTEGER AS grouping_level,
       count(*) AS events, count(DISTINCT issue_tracker) AS tickets, count(*) FILTER (WHERE {_W}) AS tier_events,
       (count(*) FILTER (WHERE {_W} AND tier_sla_breached = 1))::DOUBLE
           / nullif(count(*) FILTER (WHERE {_W}), 0) AS tier_breach_rate
FROM event_view GROUP BY CUBE (region, product, agent_id)
""")

BREACH_ASSOCIATION_SQL = _over_view(f"""
, w AS (SELECT * FROM event_view WHERE {_W}),
tot AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (WHERE tier_sla_breached = 1)::DOUBLE AS bt,
               count(*) FILTER (WHERE frt_breached = 1)::DOUBLE AS bf FROM w),
g AS (
    SELECT 'product' AS dimension, product AS value, count(*)::DOUBLE AS n1,
           count(*) FILTER (WHERE tier_sla_breached = 1)::DOUBLE AS a_t,
           count(*) FILTER (WHERE frt_breached = 1)::DOUBLE AS a_f
    FROM w GROUP BY product
    UNION ALL
    SELECT 'issue_type', issue_type, count(*)::DOUBLE,
           count(*) FILTER (WHERE tier_sla_breached = 1)::DOUBLE,
           count(*) FILTER (WHERE frt_breached = 1)::DOUBLE
    FROM w GROUP BY issue_type
)
SELECT dimension, value, n1::BIGINT AS tier_events, a_t / n1 AS tier_breach_rate, a_f / n1 AS frt_breach_rate,
       CASE WHEN n1 * (n - n1) * bt * (n - bt) > 0 THEN
           (a_t * (n - n1 - bt + a_t) - (n1 - a_t) * (bt - a_t)) / sqrt(n1 * (n - n1) * bt * (n - bt)) END
           AS phi_tier,
       CASE WHEN n1 * (n - n1) * bf * (n - bf) > 0 THEN
           (a_f * (n - n1 - bf + a_f) - (n1 - a_f) * (bf - a_f)) / sqrt(n1 * (n - n1) * bf * (n - bf)) END
           AS phi_frt
FROM g, tot
""")

BREACHES_BY_QUEUE_LENGTH_SQL = _over_view(f"""
, w AS (
    SELECT v.*, n.at AS answered_at FROM event_view v LEFT JOIN nxt n ON n.id = v.event_id
    WHERE {_W} AND event_timestamp IS NOT NULL
),
met AS (
    SELECT w.*, (SELECT count(*) FROM w o WHERE o.escalation_level = w.escalation_level
                 AND o.event_timestamp < w.event_timestamp AND o.answered_at > w.event_timestamp) AS queue
    FROM w
)
SELECT escalation_level, CASE WHEN queue = 0 THEN 0 ELSE (2 ** floor(log2(queue)))::BIGINT END AS queue_from,
       count(*) AS waits, avg(frt_breached) AS frt_breach_rate, avg(tier_sla_breached) AS tier_breach_rate,
       avg(frt_seconds) AS mean_frt_seconds
FROM met GROUP BY 1, 2
""")


def _kpis_of(dimension: str, value: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, g.value, g.tickets, g.tier_events, g.tier_breach_rate, g.frt_breach_rate,
       g.mean_frt_seconds, t.mean_tier_seconds, t.mean_resolution_seconds, t.mean_closing_seconds
FROM (
    SELECT {value} AS value, count(DISTINCT issue_tracker) AS tickets, count(*) FILTER (WHERE {_W}) AS tier_events,
           avg(tier_sla_breached) FILTER (WHERE {_W}) AS tier_breach_rate,
           avg(frt_breached) FILTER (WHERE {_W}) AS frt_breach_rate,
           avg(frt_seconds) FILTER (WHERE {_W}) AS mean_frt_seconds
    FROM event_view GROUP BY 1
) g LEFT JOIN (
    SELECT value, avg(tier_seconds) AS mean_tier_seconds, avg(resolution) AS mean_resolution_seconds,
           avg(closing) AS mean_closing_seconds
    FROM (SELECT {value} AS value, issue_tracker, sum(time_in_tier_seconds) FILTER (WHERE {_W}) AS tier_seconds
          FROM event_view WHERE issue_tracker IS NOT NULL GROUP BY 1, 2)
    JOIN (SELECT issue_tracker, max(resolution_time_seconds) AS resolution, max(closing_time_seconds) AS closing
          FROM event_view GROUP BY 1) USING (issue_tracker)
    GROUP BY value
) t ON t.value IS NOT DISTINCT FROM g.value"""


KPIS_BY_DIMENSION_SQL = _over_view(" UNION ALL ".join([
    _kpis_of("all", "NULL::VARCHAR"), _kpis_of("region", "region"), _kpis_of("product", "product"),
    _kpis_of("agent", "agent_id::VARCHAR")]))

KPI_REFERENCE_SQL = {
}

HANDOFF_PAIRS_SQL = _over_view(f"""
, p AS (
    SELECT assigned_by, assigned_to, count(*) AS handoffs, count(DISTINCT issue_tracker) AS tickets,
           avg(CASE WHEN {_W} THEN frt_seconds END) AS mean_wait_frt_seconds
    FROM event_view
    WHERE assigned_by IS NOT NULL AND assigned_to IS NOT NULL AND assigned_by <> assigned_to
    GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY handoffs DESC, assigned_by, assigned_to)::INTEGER AS pair_rank,
       assigned_by, assigned_to, handoffs, tickets, mean_wait_frt_seconds
FROM p QUALIFY pair_rank <= 50
""")
