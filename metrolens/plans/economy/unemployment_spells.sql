-- uses: current_rates, national_observations, listed_metros
WITH national_rates AS (
    SELECT * FROM national_observations QUALIFY row_number() OVER (PARTITION BY month ORDER BY line_no DESC) = 1
), above AS (
    SELECT geo_id, month, rate,
           lag(month) OVER (PARTITION BY geo_id ORDER BY month) IS DISTINCT FROM month - INTERVAL 1 MONTH AS opens
    FROM current_rates
    JOIN national_rates USING (month)
    SEMI JOIN listed_metros USING (geo_id)
    WHERE geo_id <> '99999' AND year(month) >= 2012 AND rate > national_rates.amount
), spells AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY geo_id ORDER BY month) AS spell FROM above
)
SELECT geo_id, min(month) AS start_month, max(month) AS end_month, count(*)::INT AS months,
       max(rate) AS peak_rate, first(month ORDER BY rate DESC, month) AS peak_month
FROM spells
GROUP BY geo_id, spell
