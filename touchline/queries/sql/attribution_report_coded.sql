WITH report AS (
    SELECT channel_name, event_date AS date, sum(coalesce(cost, 1)) AS cost, avg(credit) AS credit,
           sum(coalesce(cost, 0) * credit) AS credit_revenue
    FROM coded_scores JOIN session_costs USING (session_id)
    GROUP BY ALL
)
SELECT *, cost / nullif(credit, 0) AS cpo, credit_revenue / nullif(cost, 0) AS roas FROM report
