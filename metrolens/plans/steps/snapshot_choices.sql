-- uses: snapshot_rows
SELECT row_id, geo_id, month, periods_back, place = 0 AS is_latest FROM snapshot_rows
