-- Definitions that the other statements build on, written for clarity and not for scale.
WITH RECURSIVE visits AS (
    SELECT *,
           CASE WHEN regexp_full_match(event_date || ' ' || event_time,
                                       '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
                THEN try_strptime(event_date || ' ' || left(event_time, 8), '%Y-%m-%d %H:%M:%S')
           END AS ts
    FROM session_sources
), purchases AS (
    SELECT *,
           CASE WHEN regexp_full_match(conv_date || ' ' || conv_time,
                                       '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
                THEN try_strptime(conv_date || ' ' || left(conv_time, 8), '%Y-%m-%d %H:%M:%S')
           END AS conv_ts
    FROM conversions
), pairs AS (
    SELECT *, coalesce(ts < conv_ts, false) AS earlier, date_diff('second', ts, conv_ts) AS lag_seconds,
           (holder_engagement = 1)::INTEGER AS holds, (closer_engagement = 1)::INTEGER AS closes
    FROM visits JOIN purchases USING (user_id)
), journeys AS (
    SELECT *, row_number() OVER (journey ORDER BY ts, session_id) AS place,
           count(*) OVER journey AS steps,
           sum(holds) OVER journey AS holders, sum(closes) OVER journey AS closers
    FROM pairs WHERE earlier
    WINDOW journey AS (PARTITION BY conv_id)
), scores AS (
    SELECT *, (place = 1)::DOUBLE AS initializer,
           if(holders > 0, holds / holders, 1 / steps) AS holder,
           if(closers > 0, closes / closers, (place = steps)::DOUBLE) AS closer,
           (initializer + holder + closer) / 3 AS credit
    FROM journeys
), coded_scores AS (
    SELECT *,
           ((row_number() OVER (journey ORDER BY ts, session_id) = 1)::DOUBLE
            + coalesce(holds / nullif(sum(holds) OVER journey, 0), 1 / count(*) OVER journey)
            + coalesce(closes / nullif(sum(closes) OVER journey, 0),
                       (row_number() OVER (journey ORDER BY earlier DESC, ts DESC, session_id DESC)
                        = 1)::DOUBLE)) / 3 AS credit
    FROM pairs WHERE ts IS NOT NULL
    WINDOW journey AS (PARTITION BY conv_id)
), counted AS (
    SELECT * FROM stored_credits JOIN purchases USING (conv_id) JOIN visits USING (session_id, user_id)
), results AS (
    SELECT visits.*, coalesce(cost, 0) AS cost, coalesce(credit, 0) AS credit,
           coalesce(credit_revenue, 0) AS credit_revenue
    FROM visits
    LEFT JOIN session_costs USING (session_id)
    LEFT JOIN (SELECT session_id, sum(credit) AS credit, sum(credit * revenue) AS credit_revenue
               FROM counted GROUP BY ALL) USING (session_id)
), spend AS (
    SELECT channel_name, event_date, coalesce(sum(cost), 0) AS cost
    FROM session_sources LEFT JOIN session_costs USING (session_id)
    GROUP BY ALL
), model_report AS (
    SELECT channel_name, event_date AS date, cost, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(credit * revenue), 0) AS credit_revenue
    FROM spend LEFT JOIN scores USING (channel_name, event_date)
    GROUP BY ALL
), stored_report AS (
    SELECT channel_name, event_date AS date, sum(cost) AS cost, sum(credit) AS credit,
           sum(credit_revenue) AS credit_revenue
    FROM results GROUP BY ALL
), answers AS (
    SELECT response_id, request_id, received_at,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document,
           try_cast(document ->> 'statusCode' AS INTEGER) AS status_code,
           coalesce(status_code IN (200, 206), false) AS accepted,
           coalesce(json_extract(document, '$.value[*]'), []) AS score_list,
           coalesce(json_extract(document, '$.partialFailureErrors[*]'), []) AS error_list
    FROM (SELECT DISTINCT * FROM scoring_responses)
), answer_scores AS (
    SELECT response_id, received_at, (place - 1)::INTEGER AS position,
           score ->> 'conversion_id' AS conv_id, score ->> 'session_id' AS session_id,
           (score ->> 'initializer')::DOUBLE AS initializer, (score ->> 'holder')::DOUBLE AS holder,
           (score ->> 'closer')::DOUBLE AS closer, (score ->> 'credit')::DOUBLE AS credit
    FROM (SELECT response_id, received_at, unnest(score_list) AS score,
                 generate_subscripts(score_list, 1) AS place
          FROM answers WHERE accepted)
), answer_faults AS (
    SELECT response_id,
           CASE WHEN bool_or(conv_id IS NULL OR session_id IS NULL OR credit IS NULL) THEN 'null_field'
                WHEN count(DISTINCT (conv_id, session_id)) < count(*) THEN 'repeated_key'
           END AS fault
    FROM answer_scores GROUP BY ALL
), latest_scores AS (
    SELECT conv_id, session_id, credit, response_id
    FROM answer_scores JOIN answer_faults USING (response_id)
    WHERE fault IS NULL
    QUALIFY rank() OVER (PARTITION BY conv_id ORDER BY received_at DESC, response_id DESC) = 1
)
