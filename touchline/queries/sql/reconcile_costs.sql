WITH classified AS (
    SELECT channel_name, cost,
           CASE WHEN visits.session_id IS NULL THEN 'unknown_session'
                WHEN costs.session_id IS NULL THEN 'no_cost_row'
                WHEN cost IS NULL THEN 'null_cost'
                WHEN visits.session_id IN (SELECT session_id FROM counted WHERE credit > 0)
                THEN 'credited' ELSE 'uncredited' END AS status
    FROM visits FULL JOIN session_costs costs ON costs.session_id = visits.session_id
)
SELECT channel_name, status, count(*) AS sessions, coalesce(sum(cost), 0) AS cost
FROM classified GROUP BY ALL
