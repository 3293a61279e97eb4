WITH RECURSIVE cursors(range_start, span) AS (
    SELECT min(ts), date_diff('second', min(ts), max(ts)) FROM visits
    UNION ALL
    SELECT range_start + to_seconds(span // (span // 43200)), span - span // (span // 43200)
    FROM cursors WHERE span >= 43200
), runs AS (
    SELECT range_start, lead(range_start) OVER (ORDER BY range_start) AS range_end FROM cursors
), scored AS (
    SELECT *,
           ((row_number() OVER (journey ORDER BY ts, session_id) = 1)::DOUBLE
            + coalesce(holds / nullif(sum(holds) OVER journey, 0), 1 / count(*) OVER journey)
            + coalesce(closes / nullif(sum(closes) OVER journey, 0),
                       (row_number() OVER (journey ORDER BY earlier DESC, ts DESC, session_id DESC)
                        = 1)::DOUBLE)) / 3 AS credit
    FROM pairs JOIN runs ON ts BETWEEN range_start AND range_end
    WINDOW journey AS (PARTITION BY range_start, conv_id)
)
SELECT channel_name, event_date AS date, sum(coalesce(cost, 1)) AS cost, avg(credit) AS credit,
       sum(coalesce(cost, 0) * credit) AS credit_revenue
FROM scored JOIN session_costs USING (session_id)
GROUP BY channel_name, event_date, range_start
QUALIFY row_number() OVER (PARTITION BY channel_name, event_date ORDER BY range_start) = 1
