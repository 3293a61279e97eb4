WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id
                                 ORDER BY channel_name = 'Typed Address', place DESC) AS non_direct_rank
    FROM journeys
), shares AS (
    SELECT channel_name, revenue,
           unnest(['first', 'last', 'last_non_direct', 'linear', 'position']) AS model,
           unnest([(place = 1)::DOUBLE, (place = steps)::DOUBLE, (non_direct_rank = 1)::DOUBLE,
                   1 / steps,
                   CASE WHEN steps <= 2 THEN 1 / steps WHEN place IN (1, steps) THEN 0.4
                        ELSE 0.2 / (steps - 2) END]) AS part
    FROM ranked
)
SELECT model, channel_name, sum(part) AS credit, sum(part * revenue) AS credit_revenue
FROM shares GROUP BY ALL
