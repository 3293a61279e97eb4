SELECT *, coalesce(cost, 1) AS charged_cost, coalesce(cost, 0) AS weighting_cost FROM session_costs
