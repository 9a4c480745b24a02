-- uses: current_labor_records
SELECT workers.state_code, month, count(*) AS metros, sum(jobless.amount) AS unemployed,
       sum(workers.amount) AS labor_force, 100 * sum(jobless.amount) / sum(workers.amount) AS unemployment_rate
FROM current_labor_records jobless
JOIN current_labor_records workers USING (geo_id, month, seasonal_code)
WHERE seasonal_code = 'U' AND jobless.measure_code = '04' AND workers.measure_code = '06'
  AND jobless.amount IS NOT NULL AND workers.amount > 0
GROUP BY ALL
