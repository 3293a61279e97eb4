SELECT visits.session_id, channel_name, costs.session_id IS NOT NULL AS has_cost_row, cost
FROM visits LEFT JOIN session_costs costs ON costs.session_id = visits.session_id
