WITH ranges AS (
    SELECT unnest(generate_series(min(conv_ts), max(conv_ts), INTERVAL 12 HOUR)) AS range_start
    FROM purchases
), lengths AS (
    SELECT conv_id, purchases.conv_ts, count(session_id) AS steps
    FROM purchases LEFT JOIN journeys USING (conv_id) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY range_start) - 1 AS range_id, range_start,
       range_start + INTERVAL 12 HOUR AS range_end, count(conv_id) AS conversions,
       coalesce(sum(steps), 0)::BIGINT AS journey_rows
FROM ranges LEFT JOIN lengths ON conv_ts >= range_start AND conv_ts < range_start + INTERVAL 12 HOUR
GROUP BY range_start
