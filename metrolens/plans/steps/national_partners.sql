-- uses: dated_sales
SELECT month, m.geo_id, m.row_id, n.row_id AS national_row_id
FROM dated_sales m
JOIN dated_sales n USING (month)
WHERE m.geo_id <> '99999' AND n.geo_id = '99999'
