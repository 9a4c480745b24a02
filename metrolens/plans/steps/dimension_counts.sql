WITH counts AS (
    SELECT 'region_lookup_vs_list' AS comparison, count(DISTINCT a.geo_id) AS left_count,
           count(DISTINCT b.geo_id) AS right_count,
           count(DISTINCT a.geo_id) FILTER (b.geo_id IS NOT NULL) AS common_count
    FROM region_lookup a FULL JOIN metro_list b ON a.geo_id = b.geo_id
    UNION ALL
    SELECT 'rate_multipliers_vs_list', count(DISTINCT a.geo_id), count(DISTINCT b.geo_id),
           count(DISTINCT a.geo_id) FILTER (b.geo_id IS NOT NULL)
    FROM rate_multipliers a FULL JOIN metro_list b ON a.geo_id = b.geo_id
)
SELECT *, NOT (left_count = right_count AND right_count = common_count) AS mismatch FROM counts
