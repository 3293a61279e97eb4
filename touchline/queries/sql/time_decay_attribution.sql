WITH weighed AS (
    SELECT *, pow(0.5, (lag_seconds - min(lag_seconds) OVER (PARTITION BY conv_id)) / 604800) AS weight
    FROM journeys
), decayed AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY conv_id) AS credit FROM weighed
), report AS (
    SELECT channel_name, event_date AS date, cost, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(credit * revenue), 0) AS credit_revenue
    FROM spend LEFT JOIN decayed USING (channel_name, event_date)
    GROUP BY ALL
)
SELECT *, cost / nullif(credit, 0) AS cpo, credit_revenue / nullif(cost, 0) AS roas FROM report
