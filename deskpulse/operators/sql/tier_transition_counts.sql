-- Consecutive tier stays of a ticket (stays as in tier_dwell), counted per (from, to) pair.
WITH ev AS (
    SELECT * FROM issue_timeline
    WHERE issue_tracker IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
prev AS (
    SELECT *, lag(escalation_level) OVER w AS prev_tier, lag(status) OVER w AS prev_status,
           row_number() OVER w AS rn
    FROM ev WINDOW w AS (PARTITION BY issue_tracker ORDER BY event_timestamp, id)
),
stays AS (
    SELECT issue_tracker, id, event_timestamp, escalation_level FROM prev
    WHERE rn = 1 OR escalation_level IS DISTINCT FROM prev_tier
       OR (status = 'OPEN' AND prev_status IN ('RESOLVED', 'CLOSED'))
),
pairs AS (
    SELECT issue_tracker,
           coalesce(lag(escalation_level) OVER (PARTITION BY issue_tracker ORDER BY event_timestamp, id),
                    'UNGROUPED') AS from_tier,
           coalesce(escalation_level, 'UNGROUPED') AS to_tier,
           row_number() OVER (PARTITION BY issue_tracker ORDER BY event_timestamp, id) AS k
    FROM stays
)
SELECT from_tier, to_tier, count(*) AS transitions, count(DISTINCT issue_tracker) AS tickets
FROM pairs WHERE k > 1 GROUP BY from_tier, to_tier
