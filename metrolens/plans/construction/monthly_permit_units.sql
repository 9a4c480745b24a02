-- All permitted units of a metro-month, and those in buildings of five or more.
-- uses: permits_monthly
SELECT geo_id, month,
       sum(coalesce(list_sum([permit_1unit, permit_2unit, permit_3to4unit, permit_5plus]), 0))::BIGINT AS units,
       sum(coalesce(permit_5plus, 0))::BIGINT AS large_units
FROM permits_monthly
WHERE month IS NOT NULL
GROUP BY geo_id, month
