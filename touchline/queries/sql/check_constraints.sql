WITH checked AS (
    SELECT 'session_sources' AS table_name, [session_id] AS row_key,
           [user_id, event_date, event_time, channel_name] AS required,
           [holder_engagement, closer_engagement, impression_interaction] AS flags
    FROM session_sources
    UNION ALL
    SELECT 'session_arrivals', [session_id], [user_id, event_date, event_time, channel_name],
           [holder_engagement, closer_engagement, impression_interaction]
    FROM session_arrivals
    UNION ALL
    SELECT 'conversions', [conv_id], [user_id, conv_date, conv_time, revenue::VARCHAR], []
    FROM conversions
    UNION ALL
    SELECT 'conversion_arrivals', [conv_id], [user_id, conv_date, conv_time, revenue::VARCHAR], []
    FROM conversion_arrivals
    UNION ALL
    SELECT 'session_costs', [session_id], [], [] FROM session_costs
    UNION ALL
    SELECT 'cost_arrivals', [session_id], [], [] FROM cost_arrivals
    UNION ALL
    SELECT 'stored_credits', [conv_id, session_id], [credit::VARCHAR], [] FROM stored_credits
), classified AS (
    SELECT *, list_count(row_key || required) + list_count(flags)
              < len(row_key || required) + len(flags) AS incomplete,
           list_count(row_key) = len(row_key)
           AND count(*) OVER (PARTITION BY table_name, row_key) > 1 AS repeated
    FROM checked
)
SELECT table_name, count(row_key) AS row_count, count(*) FILTER (incomplete) AS null_rows,
       count(DISTINCT row_key) FILTER (repeated) AS repeated_keys,
       count(*) FILTER (list_min(flags) < 0 OR list_max(flags) > 1) AS bad_flag_rows,
       null_rows + repeated_keys + bad_flag_rows = 0 AS passed
FROM (SELECT unnest(['session_sources', 'conversions', 'session_costs', 'stored_credits',
                     'session_arrivals', 'conversion_arrivals', 'cost_arrivals']) AS table_name)
LEFT JOIN classified USING (table_name)
GROUP BY table_name
