-- uses: current_rates, metro_multipliers
WITH fresh AS (
    SELECT geo_id, arg_max(rate, month) / unemprt_cy AS factor
    FROM current_rates
    JOIN geo_attributes ON std_geography_id = geo_id
    WHERE unemprt_cy > 0 AND isfinite(unemprt_cy)
    GROUP BY geo_id, unemprt_cy
)
SELECT geo_id, m.multiplier AS old_multiplier, coalesce(factor, m.multiplier) AS multiplier,
       CASE WHEN factor IS NULL THEN 'kept' WHEN m.multiplier IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM metro_multipliers m
FULL JOIN fresh USING (geo_id)
