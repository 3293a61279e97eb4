WITH arrived AS (
    SELECT DISTINCT arrival_id, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
           CASE WHEN regexp_full_match(event_date || ' ' || event_time,
                                       '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
                THEN try_strptime(event_date || ' ' || left(event_time, 8), '%Y-%m-%d %H:%M:%S')
           END AS ts
    FROM session_arrivals
), compared AS (
    SELECT *, (SELECT max(ts) FROM arrived past WHERE past.arrival_day < arrived.arrival_day) AS cursor_ts
    FROM arrived
)
SELECT arrival_day, cursor_ts, count(*) AS arrivals, count(*) - count(ts) AS invalid_times,
       count(*) FILTER (ts < cursor_ts) AS behind,
       max(date_diff('second', ts, cursor_ts)) FILTER (ts < cursor_ts) AS max_seconds_behind
FROM compared GROUP BY ALL
