-- All rows of the months that hold a market's newest row, the one before it and the twelfth before it.
-- uses: dated_sales
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY geo_id ORDER BY month DESC, row_id DESC) - 1 AS place
    FROM dated_sales
    WHERE geo_id <> '99999'
)
SELECT *, (min(place) FILTER (place IN (0, 1, 12)) OVER (PARTITION BY geo_id, month))::INT AS periods_back
FROM numbered
QUALIFY periods_back IS NOT NULL
