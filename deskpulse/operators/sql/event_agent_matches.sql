-- Events matched to the agents they name as assignee or resolver (an OR join).
WITH ev AS (
    SELECT * FROM issue_timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
person AS (SELECT id, concat_ws(' ', first_name, last_name, sur_name) AS name FROM users)
SELECT e.id AS event_id, a.id AS agent_id,
       CASE WHEN a.id = e.assigned_to AND a.id = e.resolved_by THEN 'both'
            WHEN a.id = e.assigned_to THEN 'assigned_to' ELSE 'resolved_by' END AS matched_as,
       coalesce(p.name, '') AS agent_name, a.type AS agent_type, a.availability_status
FROM ev e
JOIN customer_support_agents a ON a.id = e.assigned_to OR a.id = e.resolved_by
LEFT JOIN person p ON p.id = a.agent
