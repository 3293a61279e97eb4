WITH moves AS (
    SELECT user_id, lag(channel_name) OVER history AS from_channel, channel_name AS to_channel,
           date_diff('second', lag(ts) OVER history, ts) AS gap
    FROM visits WHERE ts IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, session_id)
)
SELECT from_channel, to_channel, count(*) AS transitions, count(DISTINCT user_id) AS users,
       avg(gap) AS mean_gap_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS probability
FROM moves WHERE gap IS NOT NULL
GROUP BY from_channel, to_channel
