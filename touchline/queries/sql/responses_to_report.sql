WITH report AS (
    SELECT channel_name, event_date AS date, cost, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(credit * revenue), 0) AS credit_revenue
    FROM spend
    LEFT JOIN (SELECT * FROM latest_scores JOIN pairs USING (conv_id, session_id))
        USING (channel_name, event_date)
    GROUP BY ALL
)
SELECT *, cost / nullif(credit, 0) AS cpo, credit_revenue / nullif(cost, 0) AS roas FROM report
