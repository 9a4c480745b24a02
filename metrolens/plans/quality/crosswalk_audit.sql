-- uses: labor_observations, canonical_permit_records
WITH items AS (
    SELECT 'labor' AS feed, area_code AS code FROM labor_observations
    UNION ALL SELECT 'permits', area_code FROM canonical_permit_records
    UNION ALL SELECT 'sales', table_id FROM sales_export
)
SELECT feed, old_id, new_id,
       (SELECT count(*) FROM items WHERE items.feed = c.feed AND code = c.old_id) AS old_rows,
       (SELECT count(*) FROM items WHERE items.feed = c.feed AND code = c.new_id) AS new_rows,
       EXISTS (FROM metro_list WHERE geo_id = c.new_id) AS target_listed,
       EXISTS (FROM geo_crosswalk onward WHERE onward.feed = c.feed AND onward.old_id = c.new_id) AS chained
FROM geo_crosswalk c
WHERE feed IN ('labor', 'permits', 'sales')
