WITH latest AS (
    SELECT * EXCLUDE (arrival_id, arrived_at),
           CASE WHEN regexp_full_match(event_date || ' ' || event_time,
                                       '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
                THEN try_strptime(event_date || ' ' || left(event_time, 8), '%Y-%m-%d %H:%M:%S')
           END AS ts
    FROM session_arrivals WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY arrived_at DESC, arrival_id DESC) = 1
), merged AS (
    SELECT * FROM latest UNION ALL SELECT * FROM visits ANTI JOIN latest USING (session_id)
), old_rows AS (
    SELECT * FROM visits JOIN purchases USING (user_id) WHERE ts < conv_ts
), new_rows AS (
    SELECT * FROM merged JOIN purchases USING (user_id) WHERE ts < conv_ts
), differences AS (
    (FROM old_rows EXCEPT FROM new_rows) UNION ALL (FROM new_rows EXCEPT FROM old_rows)
), affected AS (
    SELECT *, (holder_engagement = 1)::INTEGER AS holds, (closer_engagement = 1)::INTEGER AS closes
    FROM new_rows SEMI JOIN differences USING (conv_id)
)
SELECT conv_id, session_id,
       ((row_number() OVER (journey ORDER BY ts, session_id) = 1)::DOUBLE
        + coalesce(holds / nullif(sum(holds) OVER journey, 0), 1 / count(*) OVER journey)
        + coalesce(closes / nullif(sum(closes) OVER journey, 0),
                   (row_number() OVER (journey ORDER BY ts DESC, session_id DESC) = 1)::DOUBLE)
       ) / 3 AS credit
FROM affected
WINDOW journey AS (PARTITION BY conv_id)
