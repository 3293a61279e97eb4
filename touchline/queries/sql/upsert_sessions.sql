WITH latest AS (
    SELECT * EXCLUDE (arrival_id, arrived_at) FROM session_arrivals WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY arrived_at DESC, arrival_id DESC) = 1
)
SELECT latest.*, CASE WHEN earlier.session_id IS NULL THEN 'inserted'
                      WHEN earlier = latest THEN 'kept' ELSE 'updated' END AS action
FROM latest LEFT JOIN session_sources earlier ON earlier.session_id = latest.session_id
UNION ALL
SELECT *, 'kept' FROM session_sources ANTI JOIN latest USING (session_id)
