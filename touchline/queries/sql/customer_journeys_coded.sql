SELECT conv_id AS conversion_id, session_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS "timestamp",
       channel_name AS channel_label, holder_engagement, closer_engagement,
       (row_number() OVER (PARTITION BY conv_id ORDER BY earlier DESC, ts DESC, session_id DESC)
        = 1)::INTEGER AS "conversion"
FROM pairs
WHERE ts BETWEEN TIMESTAMP '2023-09-01' AND TIMESTAMP '2023-10-01'
