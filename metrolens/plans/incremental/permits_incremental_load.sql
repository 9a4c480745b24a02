-- uses: permit_files, canonical_permit_records
WITH sightings AS (
    SELECT *, CASE WHEN landed_at < DATE '2019-01-01' THEN 1 WHEN landed_at < DATE '2020-01-01' THEN 2 ELSE 3 END AS run
    FROM permit_files
    WHERE grain = 'monthly'
), releases AS (
    SELECT year, month_number, max(min(run)) OVER (PARTITION BY year ORDER BY month_number) AS released
    FROM sightings
    GROUP BY year, month_number
)
SELECT file_path, line_no, greatest(run, released) AS load_run, geo_id, month, area_name AS geo_name,
       permit_1unit, permit_2unit, permit_3to4unit, permit_5plus
FROM canonical_permit_records r
JOIN releases USING (year, month_number)
JOIN sightings USING (file_path)
WHERE r.year BETWEEN 2014 AND 2020 AND r.unbroken
