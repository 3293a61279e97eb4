SELECT conv_id, session_id, credit FROM latest_scores
