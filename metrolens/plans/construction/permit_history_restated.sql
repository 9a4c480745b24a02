-- uses: canonical_permit_records, retired_code_resolution
SELECT coalesce(final_id, area_code) AS geo_id, year, count(DISTINCT area_code)::INT AS source_codes,
       sum(permit_1unit)::BIGINT AS permit_1unit, sum(permit_2unit)::BIGINT AS permit_2unit,
       sum(permit_3to4unit)::BIGINT AS permit_3to4unit, sum(permit_5plus)::BIGINT AS permit_5plus
FROM canonical_permit_records
LEFT JOIN retired_code_resolution ON old_id = area_code
WHERE grain = 'annual' AND year BETWEEN 2003 AND 2019
GROUP BY 1, 2
