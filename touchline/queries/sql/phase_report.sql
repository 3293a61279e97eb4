SELECT channel_name, phase, sum(part) AS credit, sum(part * revenue) AS credit_revenue,
       sum(part) / (SELECT count(DISTINCT conv_id) FROM journeys) AS phase_share
FROM (SELECT channel_name, revenue, unnest(['initializer', 'holder', 'closer']) AS phase,
             unnest([initializer, holder, closer]) AS part FROM scores)
GROUP BY channel_name, phase
