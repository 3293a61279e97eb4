WITH labels AS (
    SELECT channel_name, count(*) AS sessions, sum(cost) AS cost,
           lower(nfc_normalize(trim(regexp_replace(channel_name, '[\s\p{Z}]+', ' ', 'g')))) AS plain
    FROM results GROUP BY channel_name
)
SELECT channel_name, sessions, cost,
       first(channel_name) OVER (PARTITION BY plain ORDER BY sessions DESC, channel_name) AS usual_label
FROM labels
QUALIFY channel_name <> usual_label
