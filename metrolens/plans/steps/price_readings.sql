-- uses: typed_sales
SELECT median_sale_price, count(*) AS row_count, price FROM typed_sales GROUP BY ALL
