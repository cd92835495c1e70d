-- Waits begun on each day and still unanswered at its end, per tier, for every day of the log.
WITH ev AS (
    SELECT * FROM issue_timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
waits AS (
    SELECT coalesce(e.escalation_level, 'UNGROUPED') AS tier, e.event_timestamp AS began,
           (SELECT min(r.event_timestamp) FROM issue_timeline r
            WHERE r.status = 'IN_PROGRESS' AND r.issue_tracker = e.issue_tracker
              AND r.escalation_level = e.escalation_level AND r.event_timestamp >= e.event_timestamp) AS answered_at
    FROM ev e
    WHERE e.status IN ('OPEN', 'ESCALATED', 'ON_STANDBY', 'TRIAGE') AND e.event_timestamp IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(event_timestamp)::DATE, max(event_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM issue_timeline
)
SELECT t.tier AS escalation_level, d.day,
       count(*) FILTER (WHERE w.began::DATE = d.day) AS new_waits,
       count(*) FILTER (WHERE w.began < d.day + INTERVAL 1 DAY
                          AND (w.answered_at IS NULL OR w.answered_at >= d.day + INTERVAL 1 DAY)) AS unanswered
FROM (SELECT DISTINCT tier FROM waits) t CROSS JOIN days d JOIN waits w ON w.tier = t.tier
GROUP BY t.tier, d.day
