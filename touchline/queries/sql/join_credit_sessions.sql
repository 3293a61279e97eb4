SELECT conv_id, session_id, credit, channel_name, event_date AS date FROM counted
