SELECT conv_id, session_id, initializer, holder, closer, credit FROM scores
