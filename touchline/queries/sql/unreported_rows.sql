SELECT * FROM stored_report
ANTI JOIN (SELECT channel_name, event_date AS date FROM counted JOIN session_costs USING (session_id))
    USING (channel_name, date)
