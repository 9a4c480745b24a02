-- uses: canonical_permit_records
WITH sizes AS (
    SELECT geo_id, year, unnest(['1unit', '2unit', '3to4unit', '5plus']) AS building_size,
           unnest(estimated) AS estimate, unnest(reported) AS report
    FROM canonical_permit_records
    WHERE grain = 'annual' AND year BETWEEN 2003 AND 2019
)
SELECT geo_id, year, building_size, sum(estimate)::BIGINT AS estimated_units, sum(report)::BIGINT AS reported_units,
       sum(report) / nullif(sum(estimate), 0) AS reported_share
FROM sizes
WHERE estimate IS NOT NULL AND report IS NOT NULL
GROUP BY ALL
