-- uses: dated_sales
WITH regions AS (
    SELECT month, first(price ORDER BY loaded_at, row_id) AS published,
           last(price ORDER BY loaded_at, row_id) AS latest,
           max(loaded_at)::DATE - min(loaded_at)::DATE AS days
    FROM dated_sales
    WHERE price > 0
    GROUP BY geo_id, month
)
SELECT month, count(*) AS regions, count(*) FILTER (latest <> published) AS revised_regions,
       avg(100 * abs(latest - published) / published) FILTER (latest <> published) AS mean_revision_pct,
       (max(days) FILTER (latest <> published))::INT AS max_revision_days
FROM regions
GROUP BY month
