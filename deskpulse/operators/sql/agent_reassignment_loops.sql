-- Returns of a ticket to an agent who held it before somebody else did.
WITH ev AS (
    SELECT * FROM issue_timeline
    WHERE issue_tracker IS NOT NULL AND event_timestamp IS NOT NULL AND assigned_to IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
placed AS (
    SELECT *, lag(assigned_to) OVER (PARTITION BY issue_tracker ORDER BY event_timestamp, id) AS before,
           row_number() OVER (PARTITION BY issue_tracker, assigned_to ORDER BY event_timestamp, id) AS nth
    FROM ev
)
SELECT issue_tracker, assigned_to AS agent_id, count(*) AS returns, min(event_timestamp) AS first_return_ts
FROM placed WHERE before <> assigned_to AND nth > 1 GROUP BY ALL
