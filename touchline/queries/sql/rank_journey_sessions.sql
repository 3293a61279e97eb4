SELECT conv_id, session_id, user_id, earlier::INTEGER AS before_conversion,
       row_number() OVER (PARTITION BY conv_id
                          ORDER BY earlier DESC, ts DESC NULLS LAST, session_id DESC) AS session_rank
FROM pairs
