SELECT period_begin, count(*) AS row_count,
       CASE WHEN regexp_matches(period_begin, '^[0-9]{4}-[0-9]{2}') AND period_begin NOT LIKE '0000%'
            THEN TRY_CAST(period_begin[1:7] || '-01' AS DATE) END AS month
FROM sales_export
GROUP BY period_begin
