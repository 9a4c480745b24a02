-- Each metro-month's unadjusted unemployment rate after revisions.
-- uses: current_labor_records
SELECT geo_id, month, amount AS rate
FROM current_labor_records
WHERE seasonal_code = 'U' AND measure_code = '03' AND amount IS NOT NULL
