-- uses: typed_sales
SELECT row_id, months_of_supply, round_even(months_of_supply * 100, 0) / 100 AS shown FROM typed_sales
