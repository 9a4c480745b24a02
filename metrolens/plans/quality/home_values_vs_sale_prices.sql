-- uses: monthly_amounts, current_sales
SELECT geo_id, count(*)::INT AS months, median(price / amount) AS typical_ratio,
       CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT amount) > 1 THEN corr(ln(price), ln(amount)) END
           AS correlation
FROM monthly_amounts
JOIN current_sales USING (geo_id, month)
WHERE metric = 'home_value' AND price > 0
GROUP BY geo_id
HAVING count(*) >= 24
