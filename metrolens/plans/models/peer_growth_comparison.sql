-- uses: housing_growth, peer_metros
WITH growth AS (
    SELECT * FROM housing_growth WHERE metric = 'home_value' AND year_ratio IS NOT NULL
)
SELECT own.geo_id, own.month, own.year_ratio, count(peer.year_ratio)::INT AS peers,
       avg(peer.year_ratio) AS peer_year_ratio
FROM (FROM growth QUALIFY month = max(month) OVER (PARTITION BY geo_id)) own
JOIN peer_metros USING (geo_id)
LEFT JOIN growth peer ON peer.geo_id = peer_id AND peer.month = own.month
GROUP BY ALL
