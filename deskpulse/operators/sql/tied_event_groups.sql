-- Instants of one ticket held by two or more distinct events.
SELECT issue_tracker, event_timestamp, count(DISTINCT id) AS events,
       list_sort(list(DISTINCT status)) AS statuses,
       count(DISTINCT id) * count(DISTINCT id) AS view_rows
FROM issue_timeline
WHERE issue_tracker IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY issue_tracker, event_timestamp
HAVING count(DISTINCT id) >= 2
