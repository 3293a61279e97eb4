SELECT conv_id, purchases.revenue, session_id, channel_name, lag_seconds
FROM purchases LEFT JOIN (SELECT * FROM journeys WHERE place = steps) USING (conv_id)
