-- Kaplan-Meier share of waits still unanswered after each allowance, per tier.
WITH ev AS (
    SELECT * FROM issue_timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
waits AS (
    SELECT e.escalation_level, e.event_timestamp,
           (SELECT min(r.event_timestamp) FROM issue_timeline r
            WHERE r.status = 'IN_PROGRESS' AND r.issue_tracker = e.issue_tracker
              AND r.escalation_level = e.escalation_level AND r.event_timestamp >= e.event_timestamp) AS answered_at
    FROM ev e
    WHERE e.status IN ('OPEN', 'ESCALATED', 'ON_STANDBY', 'TRIAGE')
      AND e.issue_tracker IS NOT NULL AND e.escalation_level IS NOT NULL AND e.event_timestamp IS NOT NULL
),
lasting AS (
    SELECT escalation_level, answered_at IS NOT NULL AS answered,
           date_diff('second', event_timestamp,
                     coalesce(answered_at, (SELECT max(event_timestamp) FROM issue_timeline))) AS d
    FROM waits
),
ending AS (
    SELECT escalation_level, d, count(*) FILTER (WHERE answered) AS a, count(*) AS n FROM lasting GROUP BY ALL
),
steps AS (
    SELECT escalation_level, d, a,
           sum(n) OVER (PARTITION BY escalation_level ORDER BY d ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS r
    FROM ending
),
after AS (SELECT unnest([1800, 3600, 14400, 86400, 259200, 604800])::BIGINT AS after_seconds)
SELECT t.escalation_level, after_seconds, t.waits,
       coalesce((SELECT product(1 - a / r) FROM steps s
                 WHERE s.escalation_level = t.escalation_level AND s.a > 0 AND s.d <= after_seconds), 1) AS waiting_share
FROM (SELECT escalation_level, count(*) AS waits FROM lasting GROUP BY escalation_level) t CROSS JOIN after
