WITH loads AS (
    SELECT channel_name, event_date AS date, sum(coalesce(cost, 1)) AS cost, avg(credit) AS credit,
           sum(coalesce(cost, 0) * credit) AS credit_revenue,
           if(conv_date < '2023-09-15', 1, 2) AS load_no
    FROM counted JOIN session_costs USING (session_id)
    GROUP BY ALL
)
SELECT * FROM loads QUALIFY load_no = min(load_no) OVER (PARTITION BY channel_name, date)
