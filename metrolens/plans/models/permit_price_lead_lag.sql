-- uses: permits_monthly, housing_growth
WITH starts AS (
    SELECT geo_id, month, sum(permit_1unit) AS units, unnest([0, 3, 6, 12]) AS lead_months
    FROM permits_monthly
    GROUP BY geo_id, month
)
SELECT s.geo_id, lead_months, count(*)::INT AS pairs,
       CASE WHEN count(DISTINCT units) > 1 AND count(DISTINCT year_ratio) > 1 THEN corr(units, year_ratio) END
           AS correlation
FROM starts s
JOIN housing_growth g ON g.geo_id = s.geo_id AND g.month = s.month + to_months(lead_months)
WHERE metric = 'home_value' AND units IS NOT NULL AND year_ratio IS NOT NULL
GROUP BY s.geo_id, lead_months
HAVING count(*) >= 24
