WITH owned AS (
    SELECT * FROM pairs WHERE earlier
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY conv_ts, conv_id) = 1
), scored AS (
    SELECT *,
           ((row_number() OVER (journey ORDER BY ts, session_id) = 1)::DOUBLE
            + coalesce(holds / nullif(sum(holds) OVER journey, 0), 1 / count(*) OVER journey)
            + coalesce(closes / nullif(sum(closes) OVER journey, 0),
                       (row_number() OVER (journey ORDER BY ts DESC, session_id DESC) = 1)::DOUBLE)
           ) / 3 AS credit
    FROM owned
    WINDOW journey AS (PARTITION BY conv_id)
), report AS (
    SELECT channel_name, event_date AS date, cost, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(credit * revenue), 0) AS credit_revenue
    FROM spend LEFT JOIN scored USING (channel_name, event_date)
    GROUP BY ALL
)
SELECT *, cost / nullif(credit, 0) AS cpo, credit_revenue / nullif(cost, 0) AS roas FROM report
