WITH scored AS (
    SELECT *,
           ((row_number() OVER (journey ORDER BY place) = 1)::DOUBLE
            + coalesce(holds / nullif(sum(holds) OVER journey, 0), 1 / count(*) OVER journey)
            + coalesce(closes / nullif(sum(closes) OVER journey, 0), (place = steps)::DOUBLE)
           ) / 3 AS credit
    FROM (SELECT *, unnest([1, 7, 14, 30]) AS lookback_days FROM journeys)
    WHERE lag_seconds <= lookback_days * 86400
    WINDOW journey AS (PARTITION BY conv_id, lookback_days)
)
SELECT lookback_days, channel_name, count(DISTINCT conv_id) AS conversions, sum(credit) AS credit,
       sum(credit * revenue) AS credit_revenue
FROM scored GROUP BY ALL
