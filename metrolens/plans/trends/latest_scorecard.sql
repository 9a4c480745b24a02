-- uses: listed_metros, monthly_amounts, current_rates, current_sales
SELECT *
FROM listed_metros
LEFT JOIN (
    SELECT geo_id, arg_max(amount, month) AS home_value, max(month) AS home_value_month
    FROM monthly_amounts WHERE metric = 'home_value' GROUP BY geo_id
) USING (geo_id)
LEFT JOIN (
    SELECT geo_id, arg_max(amount, month) AS average_rent, max(month) AS average_rent_month
    FROM monthly_amounts WHERE metric = 'average_rent' GROUP BY geo_id
) USING (geo_id)
LEFT JOIN (
    SELECT geo_id, arg_max(rate, month) AS unemployment_rate, max(month) AS unemployment_rate_month
    FROM current_rates GROUP BY geo_id
) USING (geo_id)
LEFT JOIN (
    SELECT geo_id, arg_max(price, month) AS sale_price, max(month) AS sale_price_month
    FROM current_sales WHERE price > 0 GROUP BY geo_id
) USING (geo_id)
WHERE geo_id <> '99999'
