-- Each listed metro's five standardized features.
-- uses: listed_metros
WITH features AS (
    SELECT std_geography_id AS geo_id, unnest(range(5)) AS axis,
           unnest([ln(totpop_cy), ln(medhinc_cy), popgrw10cy, owner_cy / tothu_cy, vacant_cy / tothu_cy]) AS x
    FROM geo_attributes
    WHERE std_geography_id IN (SELECT geo_id FROM listed_metros)
      AND totpop_cy > 0 AND medhinc_cy > 0 AND tothu_cy > 0
      AND isfinite(medhinc_cy + popgrw10cy + owner_cy + vacant_cy)
), scores AS (
    SELECT *, CASE WHEN min(x) OVER one = max(x) OVER one THEN 0
                   ELSE (x - avg(x) OVER one) / stddev_pop(x) OVER one END AS score
    FROM features
    WINDOW one AS (PARTITION BY axis)
)
SELECT geo_id, list(score ORDER BY axis) AS point FROM scores GROUP BY geo_id
