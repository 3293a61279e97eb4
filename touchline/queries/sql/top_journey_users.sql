SELECT user_id, row_number() OVER (ORDER BY count(*) FILTER (earlier) DESC, user_id)::INTEGER AS user_rank,
       count(DISTINCT session_id) AS sessions, count(DISTINCT conv_id) AS conversions,
       count(*) AS pairs, count(*) FILTER (earlier) AS journey_rows
FROM pairs GROUP BY user_id
QUALIFY user_rank <= 100
