-- uses: monthly_amounts
SELECT a.*, a.amount / m.amount AS month_ratio, a.amount / y.amount AS year_ratio,
       100 * a.amount / b.amount AS index_2014
FROM monthly_amounts a
LEFT JOIN monthly_amounts m ON m.metric = a.metric AND m.geo_id = a.geo_id AND m.month = a.month - INTERVAL 1 MONTH
LEFT JOIN monthly_amounts y ON y.metric = a.metric AND y.geo_id = a.geo_id AND y.month = a.month - INTERVAL 1 YEAR
LEFT JOIN monthly_amounts b ON b.metric = a.metric AND b.geo_id = a.geo_id AND b.month = DATE '2014-01-01'
WHERE a.metric IN ('home_value', 'average_rent')
