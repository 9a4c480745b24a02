-- uses: listed_metros
WITH unmapped AS (
    SELECT region_id, region_name
    FROM home_values_wide
    ANTI JOIN (FROM region_lookup WHERE geo_id IS NOT NULL) USING (region_id)
    WHERE contains(file_name, 'Metro_') AND region_id IS NOT NULL
), places AS (
    SELECT side, id,
           lower(trim(split_part(replace(name, '-', ','), ',', 1), E' \t\r\n')) AS city,
           lower(left(trim(string_split(name, ',')[-1], E' \t\r\n'), 2)) AS state
    FROM (SELECT 'region' AS side, region_id AS id, region_name AS name FROM unmapped
          UNION ALL SELECT 'metro', geo_id, geo_name FROM listed_metros)
    WHERE contains(name, ',')
), pairs AS (
    SELECT DISTINCT r.id AS region_id, m.id AS geo_id
    FROM places r
    JOIN places m USING (city, state)
    WHERE r.side = 'region' AND m.side = 'metro' AND city <> '' AND state <> ''
)
SELECT region_id, geo_id, count(geo_id) OVER (PARTITION BY region_id) AS candidates
FROM (SELECT DISTINCT region_id FROM unmapped)
LEFT JOIN pairs USING (region_id)
