WITH latest AS (
    SELECT session_id, arrival_id, cost AS corrected FROM cost_arrivals
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY arrived_at DESC, arrival_id DESC) = 1
)
SELECT channel_name, event_date AS date, count(arrival_id) AS restated_sessions,
       coalesce(sum(cost), 0) AS old_cost,
       coalesce(sum(if(arrival_id IS NULL, cost, corrected)), 0) AS new_cost
FROM session_sources LEFT JOIN session_costs USING (session_id) LEFT JOIN latest USING (session_id)
GROUP BY ALL HAVING restated_sessions > 0
