SELECT channel_name, count(*) AS sessions, count(DISTINCT user_id) AS users, sum(cost) AS cost
FROM results SEMI JOIN (SELECT * FROM conversions WHERE revenue >= 100) USING (user_id)
GROUP BY ALL
