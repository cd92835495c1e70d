-- Schools and tickets per calendar month, by the month of the schools' first ticket.
SELECT adoption_month, month, count(DISTINCT school) AS schools, count(*) AS tickets
FROM (
    SELECT school, date_trunc('month', created_at)::DATE AS month,
           (date_trunc('month', min(created_at) OVER (PARTITION BY school)))::DATE AS adoption_month
    FROM issue_tracker WHERE school IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY ALL
