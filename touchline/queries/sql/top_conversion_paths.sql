WITH changes AS (
    SELECT * FROM journeys
    QUALIFY channel_name IS DISTINCT FROM lag(channel_name) OVER (PARTITION BY conv_id ORDER BY place)
), paths AS (
    SELECT conv_id, revenue, list(channel_name ORDER BY place) AS path FROM changes GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY count(*) DESC, len(path), path)::INTEGER AS path_rank, path,
       count(*) AS conversions, sum(revenue) AS revenue
FROM paths GROUP BY path
QUALIFY path_rank <= 50
