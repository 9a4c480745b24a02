-- uses: market_trends
WITH entries AS (
    SELECT geo_id, month, avg(home_value) AS home, avg(average_rent) AS rent, avg(unemployment_rate) AS rate,
           max(list_sum([permit_1unit, permit_2unit, permit_3to4unit, permit_5plus])) AS units
    FROM market_trends
    GROUP BY geo_id, month
), placed AS (
    SELECT *, unnest(['quarter', 'year', 'all']) AS grain,
           unnest([date_trunc('quarter', month)::DATE, date_trunc('year', month)::DATE, DATE '2014-01-01'])
               AS period_start
    FROM entries
)
SELECT geo_id, grain, period_start, count(*)::INT AS months, avg(home) AS home_value, avg(rent) AS average_rent,
       avg(rate) AS unemployment_rate, sum(units)::BIGINT AS permit_units
FROM placed
GROUP BY ALL
