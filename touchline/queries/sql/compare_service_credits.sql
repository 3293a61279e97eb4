SELECT channel_name, count(*) AS journey_rows, sum(scores.credit) AS model_credit,
       sum(coalesce(given.credit, 0)) AS service_credit,
       avg(abs(scores.credit - coalesce(given.credit, 0))) AS mean_gap
FROM scores LEFT JOIN stored_credits given USING (conv_id, session_id)
WHERE conv_id IN (SELECT conv_id FROM stored_credits)
GROUP BY ALL
