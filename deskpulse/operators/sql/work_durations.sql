-- Work duration of each IN_PROGRESS event with a resolution.
SELECT id AS event_id, issue_tracker, escalation_level,
       date_diff('second', event_timestamp, resolution_timestamp) AS work_duration_seconds
FROM (SELECT * FROM issue_timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
WHERE status = 'IN_PROGRESS' AND resolution_timestamp IS NOT NULL AND event_timestamp IS NOT NULL
