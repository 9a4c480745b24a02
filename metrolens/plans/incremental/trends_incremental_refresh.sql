-- uses: market_trends, all_unemployment_rates
SELECT *, EXISTS (
           FROM all_unemployment_rates r
           WHERE r.geo_id = t.geo_id AND r.month = t.month AND ends_with(r.file_path, '_addendum.txt')
       ) AS refreshed
FROM market_trends t
