WITH totals AS (
    SELECT channel_name, if(impression_interaction = 1, 'impression', 'visit') AS interaction,
           count(*) AS sessions, sum(cost) AS cost, sum(credit) AS credit,
           sum(credit_revenue) AS credit_revenue
    FROM results GROUP BY ALL
)
SELECT *, cost / nullif(credit, 0) AS cpo, credit_revenue / nullif(cost, 0) AS roas FROM totals
