-- uses: current_labor_records
SELECT geo_id, month, rates.amount AS stated_rate, jobless.amount AS unemployed, workers.amount AS labor_force,
       100 * jobless.amount / workers.amount AS computed_rate
FROM (FROM current_labor_records WHERE measure_code = '03') rates
JOIN (FROM current_labor_records WHERE measure_code = '04') jobless USING (geo_id, month, seasonal_code)
JOIN (FROM current_labor_records WHERE measure_code = '06') workers USING (geo_id, month, seasonal_code)
WHERE seasonal_code = 'U' AND labor_force > 0 AND round(abs(stated_rate - computed_rate), 6) > 0.1
