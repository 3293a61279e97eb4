SELECT session_id, channel_name, true AS has_cost_row, cost
FROM session_sources JOIN session_costs USING (session_id)
