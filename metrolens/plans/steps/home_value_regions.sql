SELECT region_id, file_name, region_name FROM home_values_wide
