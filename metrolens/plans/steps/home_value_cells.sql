-- uses: download_cells
SELECT region_id, month, amount FROM download_cells WHERE metric = 'home_value'
