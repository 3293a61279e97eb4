WITH prices AS (
    SELECT channel_name, ts::DATE AS day, count(*) AS paid_sessions, avg(cost) AS mean_cost
    FROM results WHERE ts IS NOT NULL AND cost > 0 GROUP BY ALL
), compared AS (
    SELECT *, (SELECT if(count(*) >= 7, median(past.mean_cost), NULL) FROM prices past
               WHERE past.channel_name = prices.channel_name
                 AND past.day BETWEEN prices.day - 14 AND prices.day - 1) AS baseline
    FROM prices
)
SELECT *, coalesce(mean_cost > 3 * baseline, false) AS anomaly FROM compared
