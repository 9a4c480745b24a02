-- The metro rates from 2012 on and the rounded national ones, listed or not.
-- uses: monthly_labor_records, national_observations
SELECT geo_id, month, amount AS unemployment_rate, file_path
FROM monthly_labor_records
WHERE seasonal_code = 'U' AND measure_code = '03' AND year >= 2012
UNION ALL
SELECT '99999', month, round_even(amount * 100, 0) / 100, NULL
FROM national_observations
