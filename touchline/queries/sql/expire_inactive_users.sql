WITH active AS (
    SELECT user_id FROM visits WHERE ts >= '2023-09-15'
    UNION SELECT user_id FROM purchases WHERE conv_ts >= '2023-09-15'
)
SELECT if(user_id IN (FROM active), 'live', 'archived') AS part, channel_name, event_date AS date,
       count(*) AS sessions, sum(cost) AS cost, sum(credit) AS credit,
       sum(credit_revenue) AS credit_revenue
FROM results GROUP BY ALL
