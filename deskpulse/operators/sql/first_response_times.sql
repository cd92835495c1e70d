-- First response time of every wait: seconds (boundaries crossed) to the next IN_PROGRESS of its ticket and tier.
WITH ev AS (
    SELECT * FROM issue_timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
cand AS (
    SELECT DISTINCT issue_tracker, escalation_level, event_timestamp AS at
    FROM issue_timeline
    WHERE status = 'IN_PROGRESS' AND issue_tracker IS NOT NULL
      AND escalation_level IS NOT NULL AND event_timestamp IS NOT NULL
),
nxt AS (
    SELECT e.id, min(c.at) AS at
    FROM ev e JOIN cand c
      ON c.issue_tracker = e.issue_tracker AND c.escalation_level = e.escalation_level
     AND c.at >= e.event_timestamp
    GROUP BY e.id
)
SELECT e.id AS event_id, e.issue_tracker, e.escalation_level,
       date_diff('second', e.event_timestamp, n.at) AS frt_seconds
FROM ev e LEFT JOIN nxt n ON n.id = e.id
WHERE e.status IN ('OPEN', 'ESCALATED', 'ON_STANDBY', 'TRIAGE')
