SELECT conv_id, session_id, credit FROM coded_scores
