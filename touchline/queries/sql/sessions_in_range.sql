SELECT session_id, user_id, ts AS event_ts, channel_name
FROM visits WHERE ts BETWEEN TIMESTAMP '2023-09-01' AND TIMESTAMP '2023-10-01'
