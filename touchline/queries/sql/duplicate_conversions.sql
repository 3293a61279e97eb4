SELECT conv_id, min(conv_id) OVER (PARTITION BY user_id, conv_date, conv_time, revenue) AS original_id,
       conv_date, revenue
FROM conversions
QUALIFY conv_id <> original_id
