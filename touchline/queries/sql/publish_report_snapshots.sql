WITH snapshots AS (
    SELECT 'channel_reporting_20231001_060000.csv' AS snapshot, channel_name, event_date AS date,
           cost, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(credit * revenue), 0) AS credit_revenue
    FROM spend
    LEFT JOIN (SELECT * FROM counted WHERE conv_date < '2023-10-01') USING (channel_name, event_date)
    GROUP BY ALL
    UNION ALL
    SELECT 'channel_reporting_20231030_060000.csv', * FROM stored_report
)
SELECT *, cost / nullif(credit, 0) AS cpo, credit_revenue / nullif(cost, 0) AS roas FROM snapshots
