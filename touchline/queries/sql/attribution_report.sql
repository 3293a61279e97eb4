SELECT *, cost / nullif(credit, 0) AS cpo, credit_revenue / nullif(cost, 0) AS roas FROM model_report
