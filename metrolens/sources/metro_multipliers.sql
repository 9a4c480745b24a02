-- Each metro's smallest unemployment multiplier.
SELECT geo_id, min(unemployment_multiplier) AS multiplier
FROM rate_multipliers
WHERE geo_type = 'US.CBSA' AND geo_id IS NOT NULL AND isfinite(unemployment_multiplier)
GROUP BY geo_id
