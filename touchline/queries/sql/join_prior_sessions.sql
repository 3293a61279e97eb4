SELECT conv_id, session_id, user_id, place AS position, (place = steps)::INTEGER AS "conversion"
FROM journeys
