SELECT conv_id, if(count(credit) = 0, 'unscored', 'stale') AS reason,
       count(place) AS journey_sessions, count(*) - count(credit) AS missing_sessions,
       count(*) - count(place) AS extra_sessions
FROM journeys FULL JOIN stored_credits USING (conv_id, session_id)
WHERE conv_id IN (SELECT conv_id FROM conversions)
GROUP BY ALL HAVING missing_sessions + extra_sessions > 0
