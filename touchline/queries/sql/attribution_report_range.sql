WITH in_range AS (
    SELECT * FROM scores WHERE conv_ts >= TIMESTAMP '2023-09-01' AND conv_ts < TIMESTAMP '2023-10-01'
), report AS (
    SELECT channel_name, event_date AS date, cost, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(credit * revenue), 0) AS credit_revenue
    FROM spend LEFT JOIN in_range USING (channel_name, event_date)
    WHERE event_date IN (SELECT event_date FROM in_range)
       OR regexp_full_match(event_date, '2023-09-(0[1-9]|[12]\d|30)')
    GROUP BY ALL
)
SELECT *, cost / nullif(credit, 0) AS cpo, credit_revenue / nullif(cost, 0) AS roas FROM report
