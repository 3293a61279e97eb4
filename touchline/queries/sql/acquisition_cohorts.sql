WITH first_visits AS (
    SELECT user_id, ts, channel_name, date_trunc('week', ts)::DATE AS cohort_week
    FROM visits WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, session_id) = 1
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, channel_name) AS cohort_users FROM first_visits
), by_age AS (
    SELECT cohort_week, channel_name, (date_diff('second', ts, conv_ts) // 604800)::INTEGER AS age_weeks,
           cohort_users, count(DISTINCT user_id) AS buyers, sum(revenue) AS revenue
    FROM members JOIN purchases USING (user_id) WHERE conv_ts > ts GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_week, channel_name ORDER BY age_weeks)
          / cohort_users AS revenue_per_user
FROM by_age
