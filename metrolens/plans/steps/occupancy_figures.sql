SELECT std_geography_id AS geo_id,
       round_even(owner_cy / nullif(tothu_cy, 0) * 100 * 100, 0) / 100 AS owner_rate,
       round_even(renter_cy / nullif(tothu_cy, 0) * 100 * 100, 0) / 100 AS renter_rate,
       round_even(vacant_cy / nullif(tothu_cy, 0) * 100 * 100, 0) / 100 AS vacancy_rate
FROM geo_attributes
