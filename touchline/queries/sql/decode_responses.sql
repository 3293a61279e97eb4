SELECT * EXCLUDE (received_at) FROM answer_scores
