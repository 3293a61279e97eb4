WITH bounds AS (
    SELECT min(ts) AS earliest, date_diff('microsecond', min(ts), max(ts))::HUGEINT AS span,
           (span // 43200000000)::BIGINT AS n
    FROM visits
), ranges AS (
    SELECT range_id,
           earliest + to_microseconds(((2 * range_id * span + n) // (2 * n))::BIGINT) AS range_start,
           earliest + to_microseconds(((2 * (range_id + 1) * span + n) // (2 * n))::BIGINT) AS range_end
    FROM (SELECT *, unnest(range(n)) AS range_id FROM bounds)
)
SELECT range_id, range_start, range_end, count(ts) AS sessions
FROM ranges LEFT JOIN visits ON ts BETWEEN range_start AND range_end
GROUP BY ALL
