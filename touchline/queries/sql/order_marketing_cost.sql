WITH parts AS (
    SELECT conv_id, coalesce(cost, 0) / count(*) OVER (PARTITION BY session_id) AS part
    FROM journeys LEFT JOIN session_costs USING (session_id)
)
SELECT conv_id, revenue, count(part) AS sessions, coalesce(sum(part), 0) AS marketing_cost,
       revenue / nullif(marketing_cost, 0) AS roas
FROM conversions LEFT JOIN parts USING (conv_id)
GROUP BY conv_id, revenue
