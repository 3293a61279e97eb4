SELECT response_id, request_id, status_code,
       CASE WHEN document IS NULL THEN 'unreadable'
            WHEN status_code = 200 THEN 'success'
            WHEN status_code = 206 THEN 'partial'
            WHEN status_code = 400 THEN 'invalid_input'
            WHEN status_code = 406 THEN 'journey_error'
            ELSE 'unknown' END AS outcome,
       accepted, len(score_list) AS scores, len(error_list) AS errors
FROM answers
