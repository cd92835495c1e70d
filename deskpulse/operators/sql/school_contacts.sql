-- Schools with the full names of their managers.
WITH person AS (SELECT id, concat_ws(' ', first_name, last_name, sur_name) AS name FROM users)
SELECT s.id, s.school_name, s.region_name, s.country_name,
       coalesce(rl.name, '') AS relationship_manager_name, coalesce(rg.name, '') AS regional_manager_name
FROM schools s
LEFT JOIN person rl ON rl.id = s.relationship_manager
LEFT JOIN person rg ON rg.id = s.regional_manager
