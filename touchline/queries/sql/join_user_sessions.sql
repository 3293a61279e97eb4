SELECT conv_id, session_id, user_id, channel_name, earlier::INTEGER AS before_conversion FROM pairs
