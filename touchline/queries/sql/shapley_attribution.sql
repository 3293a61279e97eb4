WITH shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY conv_id) AS credit
    FROM (SELECT DISTINCT conv_id, revenue, channel_name FROM journeys)
), report AS (
    SELECT channel_name, cost, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(credit * revenue), 0) AS credit_revenue
    FROM (SELECT channel_name, sum(cost) AS cost FROM spend GROUP BY ALL)
    LEFT JOIN shares USING (channel_name)
    GROUP BY ALL
)
SELECT *, cost / nullif(credit, 0) AS cpo, credit_revenue / nullif(cost, 0) AS roas FROM report
