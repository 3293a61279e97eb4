SELECT conv_id, counted.session_id, user_id, channel_name, event_date AS date, revenue, credit,
       credit * revenue AS credit_revenue, costs.session_id IS NOT NULL AS has_cost_row,
       coalesce(cost, 0) AS cost
FROM counted LEFT JOIN session_costs costs ON costs.session_id = counted.session_id
