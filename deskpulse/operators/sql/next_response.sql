-- Next IN_PROGRESS event of the same ticket and tier at or after each event.
WITH ev AS (
    SELECT * FROM issue_timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
cand AS (
    SELECT issue_tracker, escalation_level, event_timestamp AS at,
           CASE WHEN count(resolution_timestamp) = count(*) THEN min(resolution_timestamp) END AS res
    FROM issue_timeline
    WHERE status = 'IN_PROGRESS' AND issue_tracker IS NOT NULL
      AND escalation_level IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY issue_tracker, escalation_level, event_timestamp
),
nxt AS (
    SELECT e.id, min(c.at) AS at
    FROM ev e JOIN cand c
      ON c.issue_tracker = e.issue_tracker AND c.escalation_level = e.escalation_level
     AND c.at >= e.event_timestamp
    GROUP BY e.id
)
SELECT e.id AS event_id, n.at AS next_in_progress_ts, c.res AS next_resolution_ts
FROM ev e
LEFT JOIN nxt n ON n.id = e.id
LEFT JOIN cand c ON c.issue_tracker = e.issue_tracker AND c.escalation_level = e.escalation_level AND c.at = n.at
