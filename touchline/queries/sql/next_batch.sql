WITH pending AS (
    SELECT TIMESTAMP '2023-08-29 08:00:02' AS range_start,
           date_diff('second', range_start, max(ts)) AS span
    FROM visits
), next_range AS (
    SELECT range_start, range_start + to_seconds(span // (span // 43200)) AS next_cursor
    FROM pending WHERE span >= 43200
)
SELECT session_id, user_id, ts AS event_ts, next_cursor
FROM visits JOIN next_range ON ts BETWEEN range_start AND next_cursor
