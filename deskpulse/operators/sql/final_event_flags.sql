-- 1 for events at their ticket's latest timestamp.
WITH ev AS (
    SELECT * FROM issue_timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
last AS (
    SELECT issue_tracker, max(event_timestamp) AS ts FROM issue_timeline
    WHERE issue_tracker IS NOT NULL GROUP BY issue_tracker
)
SELECT e.id AS event_id,
       CASE WHEN e.issue_tracker IS NOT NULL AND e.event_timestamp = l.ts THEN 1 ELSE 0 END AS is_final_row
FROM ev e LEFT JOIN last l ON l.issue_tracker = e.issue_tracker
