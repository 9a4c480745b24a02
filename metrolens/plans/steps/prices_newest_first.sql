-- uses: dated_sales
SELECT geo_id, month, row_id, price FROM dated_sales ORDER BY geo_id, month DESC, row_id DESC
