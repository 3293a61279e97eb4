SELECT conv_id, session_id, credit, user_id, revenue, credit * revenue AS credit_revenue
FROM stored_credits JOIN conversions USING (conv_id)
