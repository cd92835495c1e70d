-- Resolution (first OPEN to last RESOLVED) and closing (last RESOLVED to last CLOSED) seconds per ticket.
WITH m AS (
    SELECT issue_tracker,
           min(CASE WHEN status = 'OPEN' THEN event_timestamp END) AS open_time,
           max(CASE WHEN status = 'RESOLVED' THEN event_timestamp END) AS resolved_time,
           max(CASE WHEN status = 'CLOSED' THEN event_timestamp END) AS closed_time
    FROM issue_timeline WHERE issue_tracker IS NOT NULL GROUP BY issue_tracker
)
SELECT issue_tracker,
       date_diff('second', open_time, resolved_time) AS resolution_time_seconds,
       date_diff('second', resolved_time, closed_time) AS closing_time_seconds
FROM m
