WITH lengths AS (
    SELECT conv_id, purchases.revenue, count(session_id) AS sessions,
           nullif(count(DISTINCT channel_name), 0) AS channels, max(lag_seconds) AS span
    FROM purchases LEFT JOIN journeys USING (conv_id) GROUP BY ALL
)
SELECT sessions, count(*) AS conversions, sum(revenue) AS revenue, avg(channels) AS mean_channels,
       median(span) AS median_seconds
FROM lengths GROUP BY ALL
