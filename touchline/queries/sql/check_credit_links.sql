SELECT conv_id, session_id, credit,
       CASE WHEN purchases.user_id IS NULL THEN 'unknown_conversion'
            WHEN visits.user_id IS NULL THEN 'unknown_session'
            WHEN purchases.user_id <> visits.user_id THEN 'other_user'
            WHEN ts IS NULL OR conv_ts IS NULL THEN 'invalid_time'
            WHEN ts >= conv_ts THEN 'not_before'
            WHEN session_id NOT IN (SELECT session_id FROM session_costs) THEN 'no_cost_row'
       END AS reason
FROM stored_credits LEFT JOIN purchases USING (conv_id) LEFT JOIN visits USING (session_id)
WHERE reason IS NOT NULL
