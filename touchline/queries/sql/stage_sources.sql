SELECT table_name, ts::DATE AS day, count(*) AS row_count, coalesce(sum(amount), 0) AS amount
FROM (SELECT 'session_sources' AS table_name, ts, 0::DOUBLE AS amount FROM visits
      UNION ALL
      SELECT 'conversions', conv_ts, revenue FROM purchases
      UNION ALL
      SELECT 'session_costs', ts, cost FROM session_costs LEFT JOIN visits USING (session_id))
GROUP BY ALL
