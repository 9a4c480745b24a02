-- uses: monthly_amounts, listed_metros
WITH latest AS (
    SELECT geo_id, max(month) AS month, arg_max(amount, month) AS home_value
    FROM monthly_amounts
    SEMI JOIN listed_metros USING (geo_id)
    WHERE metric = 'home_value' AND geo_id <> '99999'
    GROUP BY geo_id
)
SELECT geo_id, month, home_value / medhinc_cy AS price_to_income, 12 * rents.amount / medhinc_cy AS rent_to_income,
       (rank() OVER (ORDER BY home_value / medhinc_cy))::INT AS affordability_rank
FROM latest
JOIN geo_attributes ON std_geography_id = geo_id
LEFT JOIN (FROM monthly_amounts WHERE metric = 'average_rent') rents USING (geo_id, month)
WHERE medhinc_cy > 0 AND isfinite(medhinc_cy)
