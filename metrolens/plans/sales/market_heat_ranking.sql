-- uses: current_sales
WITH ranks AS (
    SELECT geo_id, month,
           (rank() OVER (PARTITION BY month ORDER BY months_of_supply))::INT AS supply_rank,
           (rank() OVER (PARTITION BY month ORDER BY median_dom))::INT AS dom_rank,
           (rank() OVER (PARTITION BY month ORDER BY price_drops))::INT AS drops_rank
    FROM current_sales
    WHERE region_type = 'metro' AND months_of_supply + median_dom + price_drops IS NOT NULL
)
SELECT *, (rank() OVER (PARTITION BY month ORDER BY supply_rank + dom_rank + drops_rank))::INT AS heat_rank
FROM ranks
