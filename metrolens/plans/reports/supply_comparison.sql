-- uses: national_pairs
SELECT geo_id, geo_name, month,
       round_even(months_of_supply * 100, 0) / 100 AS market_value,
       round_even(national_supply * 100, 0) / 100 AS national_value
FROM national_pairs
