SELECT conv_id, count(*) AS sessions, round(sum(credit), 6) AS total, min(credit) AS min_credit,
       max(credit) AS max_credit, bool_and(credit BETWEEN 0 AND 1) AS in_range,
       total BETWEEN 0.999 AND 1.001 AS sums_to_one, in_range AND sums_to_one AS passed
FROM stored_credits GROUP BY conv_id
