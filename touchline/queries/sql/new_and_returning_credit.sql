WITH kinds AS (
    SELECT conv_id,
           CASE WHEN conv_ts IS NULL THEN 'unknown'
                WHEN row_number() OVER (PARTITION BY user_id ORDER BY conv_ts NULLS LAST, conv_id) = 1
                THEN 'new' ELSE 'returning' END AS order_type
    FROM purchases
)
SELECT channel_name, order_type, count(DISTINCT conv_id) AS conversions,
       count(DISTINCT user_id) AS users, sum(credit) AS credit,
       sum(credit * revenue) AS credit_revenue
FROM counted JOIN kinds USING (conv_id)
GROUP BY ALL
