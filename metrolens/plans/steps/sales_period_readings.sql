-- uses: typed_sales
SELECT period_begin, count(*) AS row_count, CASE WHEN month IS NOT NULL THEN period_date END AS period_date
FROM typed_sales
GROUP BY ALL
