-- Stays of a ticket in one tier, from entering it to the next stay start or RESOLVED event.
WITH ev AS (
    SELECT * FROM issue_timeline
    WHERE issue_tracker IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
prev AS (
    SELECT *,
           lag(escalation_level) OVER w AS prev_tier,
           lag(status) OVER w AS prev_status,
           row_number() OVER w AS rn
    FROM ev WINDOW w AS (PARTITION BY issue_tracker ORDER BY event_timestamp, id)
),
flagged AS (
    SELECT *,
           (rn = 1 OR escalation_level IS DISTINCT FROM prev_tier
            OR (status = 'OPEN' AND prev_status IN ('RESOLVED', 'CLOSED'))) AS begins
    FROM prev
),
ends AS (
    SELECT *,
           min(CASE WHEN begins OR status = 'RESOLVED' THEN rn END) OVER (
               PARTITION BY issue_tracker ORDER BY rn
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS end_rn
    FROM flagged
)
SELECT a.issue_tracker, a.id AS stay_start_id, a.escalation_level, a.event_timestamp AS entered,
       b.event_timestamp AS left_at, date_diff('second', a.event_timestamp, b.event_timestamp) AS dwell_seconds
FROM ends a LEFT JOIN ends b ON b.issue_tracker = a.issue_tracker AND b.rn = a.end_rn
WHERE a.begins
