WITH totals AS (
    SELECT ['channel_week', 'channel', 'week', 'total'][grouping(channel_name, week) + 1] AS level,
           channel_name, week, sum(cost) AS cost, sum(credit) AS credit,
           sum(credit_revenue) AS credit_revenue
    FROM (SELECT *, date_trunc('week', ts)::DATE AS week FROM results WHERE ts IS NOT NULL)
    GROUP BY CUBE (channel_name, week) HAVING count(*) > 0
)
SELECT *, cost / nullif(credit, 0) AS cpo, credit_revenue / nullif(cost, 0) AS roas FROM totals
