-- First OPEN, last RESOLVED and last CLOSED time per ticket.
SELECT issue_tracker,
       min(CASE WHEN status = 'OPEN' THEN event_timestamp END) AS open_time,
       max(CASE WHEN status = 'RESOLVED' THEN event_timestamp END) AS resolved_time,
       max(CASE WHEN status = 'CLOSED' THEN event_timestamp END) AS closed_time
FROM issue_timeline
WHERE issue_tracker IS NOT NULL
GROUP BY issue_tracker
