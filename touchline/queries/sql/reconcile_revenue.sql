WITH classified AS (
    SELECT *, CASE WHEN earned IS NOT NULL THEN 'credited'
                   WHEN conv_ts IS NULL THEN 'invalid_time'
                   WHEN user_id NOT IN (SELECT user_id FROM visits) THEN 'no_sessions'
                   WHEN conv_id NOT IN (SELECT conv_id FROM journeys) THEN 'no_earlier_session'
                   ELSE 'unscored' END AS status
    FROM purchases
    LEFT JOIN (SELECT conv_id, sum(credit * revenue) AS earned FROM counted GROUP BY ALL) USING (conv_id)
)
SELECT conv_date, status, count(*) AS conversions, sum(revenue) AS revenue,
       coalesce(sum(earned), 0) AS credit_revenue
FROM classified GROUP BY ALL
