-- The last sales row to arrive for each region and month.
-- uses: dated_sales
SELECT *
FROM dated_sales
QUALIFY row_number() OVER (PARTITION BY geo_id, month ORDER BY loaded_at DESC, row_id DESC) = 1
