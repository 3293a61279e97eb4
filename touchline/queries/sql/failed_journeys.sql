WITH listed AS (
    SELECT response_id, received_at, place, entry ->> 'conversion_id' AS conv_id,
           entry ->> 'message' AS message
    FROM (SELECT response_id, received_at, unnest(error_list) AS entry,
                 generate_subscripts(error_list, 1) AS place FROM answers)
), latest AS (
    SELECT *, count(DISTINCT response_id) OVER (PARTITION BY conv_id) AS failures
    FROM listed WHERE conv_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY conv_id
                               ORDER BY received_at DESC, response_id DESC, place DESC) = 1
)
SELECT conv_id, failures, response_id AS last_response_id, message,
       EXISTS (SELECT 1 FROM answer_scores later
               WHERE later.conv_id = latest.conv_id
                 AND (later.received_at, later.response_id)
                     > (latest.received_at, latest.response_id)) AS recovered
FROM latest
