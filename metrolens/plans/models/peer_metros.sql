-- uses: demographic_points
SELECT a.geo_id,
       (row_number() OVER (PARTITION BY a.geo_id ORDER BY list_distance(a.point, b.point), b.geo_id))::INT AS position,
       b.geo_id AS peer_id, list_distance(a.point, b.point) AS distance
FROM demographic_points a
JOIN demographic_points b ON a.geo_id <> b.geo_id
QUALIFY position <= 5
