SELECT region_id, file_name, size_rank, region_name, region_type, state_name FROM home_values_wide
UNION ALL
SELECT region_id, file_name, size_rank, region_name, NULL, NULL FROM rents_wide
UNION ALL
SELECT region_id, file_name, size_rank, region_name, region_type, state_name FROM price_cuts_wide
