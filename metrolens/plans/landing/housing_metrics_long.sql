-- uses: download_cells
SELECT CASE WHEN contains(file_name, 'zhvi') THEN 'home_value'
            WHEN contains(file_name, 'ZORI') THEN 'average_rent'
            ELSE 'value' END AS metric,
       region_id, region_name, month, amount
FROM download_cells
