WITH totals AS (
    SELECT channel_name, day, count(DISTINCT ts::DATE) AS active_days, sum(cost) AS cost,
           sum(credit) AS credit, sum(credit_revenue) AS credit_revenue
    FROM (SELECT DISTINCT channel_name, ts::DATE AS day FROM visits)
    JOIN results USING (channel_name)
    WHERE ts::DATE BETWEEN day - 6 AND day
    GROUP BY ALL
)
SELECT *, cost / nullif(credit, 0) AS cpo, credit_revenue / nullif(cost, 0) AS roas FROM totals
