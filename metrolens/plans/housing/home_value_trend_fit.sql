-- uses: monthly_amounts
WITH points AS (
    SELECT geo_id, amount, date_diff('month', DATE '2014-01-01', month) AS t
    FROM monthly_amounts
    WHERE metric = 'home_value' AND month >= DATE '2014-01-01'
)
SELECT geo_id, count(*)::INT AS months,
       exp(regr_intercept(ln(amount), t)) AS trend_start_value,
       exp(12 * regr_slope(ln(amount), t)) AS yearly_growth_ratio,
       arg_max(amount, t) / exp(regr_intercept(ln(amount), t) + regr_slope(ln(amount), t) * max(t)) AS latest_to_trend
FROM points
GROUP BY geo_id
HAVING count(*) >= 12
