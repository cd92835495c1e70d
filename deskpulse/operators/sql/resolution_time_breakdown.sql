-- Seconds between each ticket's first OPEN and last RESOLVED, by the tier and status that held.
WITH ev AS (
    SELECT * FROM issue_timeline WHERE issue_tracker IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
limits AS (
    SELECT issue_tracker, min(event_timestamp) FILTER (WHERE status = 'OPEN') AS open_time,
           max(event_timestamp) FILTER (WHERE status = 'RESOLVED') AS resolved_time
    FROM ev GROUP BY issue_tracker
),
spans AS (
    SELECT *, lead(event_timestamp) OVER (PARTITION BY issue_tracker ORDER BY event_timestamp, id) AS until FROM ev
),
clipped AS (
    SELECT s.issue_tracker, coalesce(s.escalation_level, 'UNGROUPED') AS escalation_level, s.status,
           sum(date_diff('second', greatest(s.event_timestamp, l.open_time), least(s.until, l.resolved_time))) AS seconds
    FROM spans s JOIN limits l ON l.issue_tracker = s.issue_tracker AND l.open_time < l.resolved_time
    WHERE s.until > l.open_time AND s.event_timestamp < l.resolved_time
    GROUP BY ALL
)
SELECT escalation_level, status, count(*) AS tickets, sum(seconds)::BIGINT AS seconds,
       sum(seconds) / sum(sum(seconds)) OVER () AS share
FROM clipped WHERE seconds > 0 GROUP BY escalation_level, status
