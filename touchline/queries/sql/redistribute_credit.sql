WITH rules AS (
    SELECT channel_name, max(fraction) AS fraction
    FROM redistribution_rules WHERE fraction > 0 AND fraction <= 1 GROUP BY ALL
), pooled AS (
    SELECT *, coalesce(sum(credit * fraction) OVER journey, 0) AS pool,
           count(*) FILTER (fraction IS NULL) OVER journey AS receivers,
           sum(credit) FILTER (fraction IS NULL) OVER journey AS receivers_credit
    FROM scores LEFT JOIN rules USING (channel_name)
    WINDOW journey AS (PARTITION BY conv_id)
)
SELECT conv_id, session_id, channel_name, credit AS credit_before,
       CASE WHEN receivers = 0 THEN credit
            WHEN fraction IS NOT NULL THEN credit * (1 - fraction)
            WHEN receivers_credit = 0 THEN pool / receivers
            ELSE credit + pool * credit / receivers_credit END AS credit
FROM pooled
