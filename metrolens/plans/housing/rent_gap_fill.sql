-- uses: monthly_amounts
WITH rents AS (
    SELECT * FROM monthly_amounts WHERE metric = 'average_rent'
), calendar AS (
    SELECT geo_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM rents
    GROUP BY geo_id
)
SELECT c.geo_id, c.month,
       CASE WHEN a.month = c.month THEN a.amount
            ELSE a.amount + (b.amount - a.amount) * date_diff('month', a.month, c.month)
                                                  / date_diff('month', a.month, b.month) END AS average_rent,
       a.month <> c.month AS interpolated
FROM calendar c
ASOF JOIN rents a ON a.geo_id = c.geo_id AND c.month >= a.month
ASOF JOIN rents b ON b.geo_id = c.geo_id AND c.month <= b.month
