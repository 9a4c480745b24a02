-- uses: canonical_permit_records
SELECT geo_id, year, count(*) AS records, make_date(year, max(month_number), 1) AS latest_month,
       sum(permit_1unit)::BIGINT AS permit_1unit, sum(permit_2unit)::BIGINT AS permit_2unit,
       sum(permit_3to4unit)::BIGINT AS permit_3to4unit, sum(permit_5plus)::BIGINT AS permit_5plus
FROM canonical_permit_records
WHERE grain = 'monthly'
GROUP BY geo_id, year
