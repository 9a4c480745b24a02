-- Each cell once under every metro of its region.
-- uses: download_cells
SELECT geo_id, download_cells.*
FROM download_cells
JOIN (SELECT DISTINCT region_id, geo_id FROM region_lookup WHERE geo_id IS NOT NULL) USING (region_id)
