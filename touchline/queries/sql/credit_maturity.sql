WITH by_lag AS (
    SELECT channel_name, (conv_ts::DATE - ts::DATE)::INTEGER AS lag_days, sum(credit) AS credit,
           sum(credit * revenue) AS credit_revenue
    FROM counted WHERE ts < conv_ts GROUP BY ALL
)
SELECT *, sum(credit) OVER (PARTITION BY channel_name ORDER BY lag_days)
          / nullif(sum(credit) OVER (PARTITION BY channel_name), 0) AS matured_share
FROM by_lag
