-- uses: download_files, judged_download_lines, download_figures
WITH ids AS (
    SELECT DISTINCT kind, fields[list_position(headings, 'RegionID')] AS region_id,
                    fields[list_position(headings, 'Geo_ID')] AS geo_id
    FROM judged_download_lines
    WHERE is_record
), cells AS (
    SELECT geo_id, month, region_name AS geo_name, metric, amount
    FROM download_figures JOIN ids USING (region_id)
    WHERE download_figures.kind = 'housing' AND month >= '2014-01-01'
      AND ids.kind = 'region_lookup' AND geo_id IN (SELECT geo_id FROM ids WHERE kind = 'metro_list')
), wanted AS (
    SELECT geo_id, month, geo_name, others.metric
    FROM cells, (SELECT DISTINCT metric FROM download_files WHERE kind = 'housing' AND metric <> 'home_value') others
    WHERE cells.metric = 'home_value'
)
SELECT * FROM cells WHERE metric = 'home_value'
UNION ALL
SELECT wanted.*, amount FROM wanted LEFT JOIN cells USING (geo_id, month, metric)
