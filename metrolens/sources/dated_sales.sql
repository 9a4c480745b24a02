-- The sales rows that have a region and a month.
-- uses: typed_sales
SELECT * FROM typed_sales WHERE geo_id IS NOT NULL AND month IS NOT NULL
