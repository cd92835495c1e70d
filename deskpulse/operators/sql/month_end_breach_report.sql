-- Breach rates of each month's waits, from the log as recorded by the month's end and as it is now.
WITH ev AS (
    SELECT *, date_trunc('month', event_timestamp)::DATE AS month
    FROM issue_timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
editions AS (SELECT true AS published UNION ALL SELECT false),
waits AS (
    SELECT e.*, published, CASE WHEN published THEN month + INTERVAL 1 MONTH ELSE 'infinity'::TIMESTAMP END AS cutoff
    FROM ev e CROSS JOIN editions
    WHERE status IN ('OPEN', 'ESCALATED', 'ON_STANDBY', 'TRIAGE') AND event_timestamp IS NOT NULL
),
answered AS (
    SELECT w.id, w.issue_tracker, w.month, w.published, w.created_at < w.cutoff AS counts, w.event_timestamp AS began,
           r.event_timestamp AS answered_at, CASE WHEN r.resolution_timestamp < w.cutoff THEN r.resolution_timestamp END AS resolved_at
    FROM waits w LEFT JOIN ev r
      ON r.status = 'IN_PROGRESS' AND r.issue_tracker = w.issue_tracker AND r.escalation_level = w.escalation_level
     AND r.event_timestamp >= w.event_timestamp AND r.created_at < w.cutoff
    QUALIFY row_number() OVER (PARTITION BY w.id, w.published ORDER BY answered_at, resolved_at NULLS FIRST) = 1
),
flagged AS (
    SELECT a.*, coalesce(date_diff('second', began, answered_at) > allowed, false)::INTEGER AS frt,
           coalesce(date_diff('second', began, resolved_at) > allowed, false)::INTEGER AS tier
    FROM answered a LEFT JOIN issue_tracker t ON t.id = a.issue_tracker
    LEFT JOIN (SELECT id, CASE max_duration
                   WHEN 'THIRTY_MINUTES' THEN 1800 WHEN 'ONE_HOUR' THEN 3600 WHEN 'FOUR_HOURS' THEN 14400
                   WHEN 'ONE_DAY' THEN 86400 WHEN 'THREE_DAYS' THEN 259200 WHEN 'ONE_WEEK' THEN 604800 END AS allowed
               FROM service_level_agreement) s ON s.id = t.sla
)
SELECT month, count(*) FILTER (WHERE published AND counts) AS published_waits,
       avg(frt) FILTER (WHERE published AND counts) AS published_frt_breach_rate,
       avg(tier) FILTER (WHERE published AND counts) AS published_tier_breach_rate,
       count(*) FILTER (WHERE NOT published) AS current_waits,
       avg(frt) FILTER (WHERE NOT published) AS current_frt_breach_rate,
       avg(tier) FILTER (WHERE NOT published) AS current_tier_breach_rate
FROM flagged GROUP BY month
