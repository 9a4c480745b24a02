-- uses: typed_sales
WITH arrivals AS (
    SELECT loaded_at::DATE AS arrival_day, CASE WHEN table_id IS NOT NULL THEN loaded_at::DATE - month END AS delay
    FROM typed_sales
)
SELECT arrival_day, count(*) AS row_count, count(*) - count(delay) AS undated_rows,
       count(*) FILTER (delay > 60) AS late_rows, max(delay)::INT AS max_delay_days
FROM arrivals
GROUP BY arrival_day
