-- uses: monthly_permit_units
SELECT own.geo_id, own.month, own.units, count(*)::INT AS months_present, sum(p.units)::BIGINT AS trailing_units,
       sum(p.large_units) / nullif(sum(p.units), 0) AS share_5plus
FROM monthly_permit_units own
JOIN monthly_permit_units p ON p.geo_id = own.geo_id AND date_diff('month', p.month, own.month) BETWEEN 0 AND 11
GROUP BY ALL
