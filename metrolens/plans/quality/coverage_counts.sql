-- uses: listed_metros, housing_monthly, unemployment_monthly, market_trends, population_yearly, permits_monthly
WITH members AS (
    SELECT 'list' AS stage, geo_id FROM listed_metros
    UNION SELECT 'housing', geo_id FROM housing_monthly
    UNION SELECT 'unemployment', geo_id FROM unemployment_monthly
    UNION SELECT 'trends', geo_id FROM market_trends
    UNION SELECT 'population', geo_id FROM population_yearly
    UNION SELECT 'permits', geo_id FROM permits_monthly
), counts AS (
    SELECT one || '_vs_' || other AS comparison,
           (SELECT count(*) FROM members WHERE stage = one) AS left_count,
           (SELECT count(*) FROM members WHERE stage = other) AS right_count,
           (SELECT count(*) FROM members a JOIN members b USING (geo_id) WHERE a.stage = one AND b.stage = other)
               AS common_count
    FROM (VALUES ('housing', 'list'), ('unemployment', 'list'), ('trends', 'population'), ('trends', 'permits'))
        AS pairs(one, other)
)
SELECT *, NOT (left_count = right_count AND right_count = common_count) AS mismatch
FROM counts
