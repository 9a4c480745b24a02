-- uses: metro_multipliers
SELECT *, 'US.CBSA' AS geo_type FROM metro_multipliers
