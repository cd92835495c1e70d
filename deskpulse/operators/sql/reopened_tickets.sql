-- OPEN events after some RESOLVED or CLOSED event of the same ticket, ordered by (timestamp, id).
WITH ev AS (
    SELECT * FROM issue_timeline
    WHERE issue_tracker IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
marked AS (
    SELECT *, max(CASE WHEN status IN ('RESOLVED', 'CLOSED') THEN 1 ELSE 0 END) OVER (
        PARTITION BY issue_tracker ORDER BY event_timestamp, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended_before
    FROM ev
)
SELECT issue_tracker, count(*) AS reopenings, min(event_timestamp) AS first_reopen_ts
FROM marked WHERE status = 'OPEN' AND ended_before = 1
GROUP BY issue_tracker
