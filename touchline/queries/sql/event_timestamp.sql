SELECT session_id, event_date, event_time, ts AS event_ts FROM visits
