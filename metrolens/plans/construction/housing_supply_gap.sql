-- uses: permits_per_capita, population_growth
SELECT geo_id, count(*)::INT AS years, sum(net_change) / max(totpop_cy / (owner_cy + renter_cy)) AS new_households,
       sum(p.permit_units)::BIGINT AS permit_units, new_households - sum(p.permit_units) AS shortfall
FROM permits_per_capita p
JOIN population_growth USING (geo_id, year)
JOIN geo_attributes ON std_geography_id = geo_id
WHERE year < 2020 AND totpop_cy > 0 AND owner_cy + renter_cy > 0
GROUP BY geo_id
