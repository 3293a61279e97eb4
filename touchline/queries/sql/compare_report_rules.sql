WITH charged AS (
    SELECT session_id, count(*) AS charges, sum(coalesce(cost, 1)) AS charge,
           sum(coalesce(cost, 0) * credit) AS weighted
    FROM counted JOIN session_costs USING (session_id) GROUP BY ALL
)
SELECT channel_name, sum(cost) AS cost, sum(credit) AS credit, sum(credit_revenue) AS credit_revenue,
       sum(credit_revenue) / nullif(sum(cost), 0) AS roas,
       coalesce(sum(charge), 0) AS coded_cost, coalesce(sum(weighted), 0) AS coded_revenue,
       coded_revenue / nullif(coded_cost, 0) AS coded_roas,
       count(*) - count(charges) AS dropped_sessions,
       count(*) FILTER (charges > 1) AS recharged_sessions
FROM results LEFT JOIN charged USING (session_id)
GROUP BY channel_name
