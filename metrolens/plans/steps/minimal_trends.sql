-- uses: home_values_with_unemployment
SELECT geo_id, month, geo_name, home_value, NULL::DOUBLE AS average_rent, NULL::DOUBLE AS price_cut_share,
       unemployment_rate, NULL::BIGINT AS permit_1unit, NULL::BIGINT AS permit_2unit,
       NULL::BIGINT AS permit_3to4unit, NULL::BIGINT AS permit_5plus
FROM home_values_with_unemployment
