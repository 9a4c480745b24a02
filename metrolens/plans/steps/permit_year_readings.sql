-- uses: canonical_permit_records
SELECT file_path, year, count(*) AS row_count, make_date(year, 1, 1) AS year_start
FROM canonical_permit_records
WHERE grain = 'annual'
GROUP BY ALL
