-- Agents connected by handoffs in either direction: smallest connected id and component size.
WITH RECURSIVE ev AS (
    SELECT * FROM issue_timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
e AS (
    SELECT DISTINCT assigned_by AS a, assigned_to AS b FROM ev
    WHERE assigned_by IS NOT NULL AND assigned_to IS NOT NULL AND assigned_by <> assigned_to
    UNION
    SELECT DISTINCT assigned_to, assigned_by FROM ev
    WHERE assigned_by IS NOT NULL AND assigned_to IS NOT NULL AND assigned_by <> assigned_to
),
reach(v, c) AS (
    SELECT a, a FROM e
    UNION
    SELECT r.v, e.b FROM reach r JOIN e ON e.a = r.c
),
comp AS (SELECT v AS agent_id, min(c) AS component FROM reach GROUP BY v)
SELECT agent_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
