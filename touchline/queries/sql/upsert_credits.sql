SELECT * FROM latest_scores
UNION ALL
SELECT conv_id, session_id, credit, NULL FROM stored_credits ANTI JOIN latest_scores USING (conv_id)
