WITH daily AS (
    SELECT channel_name, sum(cost) AS spent, sum(credit_revenue) AS earned
    FROM results WHERE ts IS NOT NULL
    GROUP BY channel_name, ts::DATE HAVING spent >= 0.00001 AND earned >= 0.00001
), fits AS (
    SELECT channel_name, count(*) AS days, regr_intercept(ln(earned), ln(spent)) AS intercept,
           regr_slope(ln(earned), ln(spent)) AS elasticity
    FROM daily GROUP BY ALL HAVING count(*) >= 10 AND max(spent) - min(spent) > 0.00001
)
SELECT channel_name, days, exp(intercept) AS multiplier, elasticity,
       sqrt(avg(pow(ln(earned) - intercept - elasticity * ln(spent), 2))) AS rmse
FROM fits JOIN daily USING (channel_name)
GROUP BY ALL
