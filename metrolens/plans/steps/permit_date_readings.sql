-- uses: canonical_permit_records
SELECT year, survey_date, count(*) AS row_count, month
FROM canonical_permit_records
WHERE grain = 'monthly'
GROUP BY ALL
