-- uses: listed_home_values, permits_monthly
SELECT h.*, permit_1unit, permit_2unit, permit_3to4unit, permit_5plus
FROM listed_home_values h
LEFT JOIN permits_monthly USING (geo_id, month)
