-- The log with known statuses and tiers spelt exactly, without events that lack a ticket, a time or a known status.
WITH ev AS (
    SELECT *, translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_status,
           translate(trim(escalation_level, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_tier
    FROM issue_timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
)
SELECT id, issue_tracker,
       CASE WHEN plain_tier IN ('tier 1', 'tier 2', 'tier 3') THEN 'T' || plain_tier[2:] ELSE escalation_level END AS escalation_level,
       upper(plain_status) AS status, event_timestamp, first_response_timestamp, resolution_timestamp,
       assigned_by, assigned_to, resolved_by, created_at
FROM ev
WHERE issue_tracker IS NOT NULL AND event_timestamp IS NOT NULL
  AND plain_status IN ('open', 'triage', 'on_standby', 'escalated', 'in_progress', 'resolved', 'closed')
