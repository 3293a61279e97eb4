SELECT session_id,
       min(session_id) OVER (PARTITION BY user_id, event_date, event_time, channel_name,
                             holder_engagement, closer_engagement, impression_interaction) AS original_id,
       channel_name, event_date AS date, cost
FROM session_sources LEFT JOIN session_costs USING (session_id)
QUALIFY session_id <> original_id
