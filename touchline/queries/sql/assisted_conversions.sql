WITH roles AS (
    SELECT DISTINCT conv_id, revenue, channel_name, place = steps AS closing FROM journeys
)
SELECT channel_name, count(*) FILTER (closing) AS closed, count(*) FILTER (NOT closing) AS assisted,
       sum(if(closing, revenue, 0)) AS closed_revenue, sum(if(closing, 0, revenue)) AS assisted_revenue,
       assisted / nullif(closed, 0) AS assist_ratio
FROM roles GROUP BY channel_name
