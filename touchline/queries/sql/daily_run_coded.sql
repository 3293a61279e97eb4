WITH pending AS (
    SELECT TIMESTAMP '2023-08-29 08:00:02' AS range_start,
           date_diff('second', range_start, max(ts)) AS span
    FROM visits
), next_range AS (
    SELECT range_start, range_start + to_seconds(span // (span // 43200)) AS range_end
    FROM pending WHERE span >= 43200
), scored AS (
    SELECT *,
           ((row_number() OVER (journey ORDER BY ts, session_id) = 1)::DOUBLE
            + coalesce(holds / nullif(sum(holds) OVER journey, 0), 1 / count(*) OVER journey)
            + coalesce(closes / nullif(sum(closes) OVER journey, 0),
                       (row_number() OVER (journey ORDER BY earlier DESC, ts DESC, session_id DESC)
                        = 1)::DOUBLE)) / 3 AS credit
    FROM pairs JOIN next_range ON ts BETWEEN range_start AND range_end
    WINDOW journey AS (PARTITION BY conv_id)
), report AS (
    SELECT channel_name, event_date AS date, sum(coalesce(cost, 1)) AS cost, avg(credit) AS credit,
           sum(coalesce(cost, 0) * credit) AS credit_revenue
    FROM scored JOIN session_costs USING (session_id)
    GROUP BY ALL
)
SELECT *, cost / nullif(credit, 0) AS cpo, credit_revenue / nullif(cost, 0) AS roas FROM report
