WITH RECURSIVE renamings AS (
    SELECT old_id, new_id FROM geo_crosswalk WHERE feed = 'history'
), walks AS (
    SELECT old_id, new_id AS reached, [old_id] AS visited FROM renamings
    UNION ALL
    SELECT w.old_id, r.new_id, list_append(visited, reached)
    FROM walks w
    JOIN renamings r ON r.old_id = reached
    WHERE NOT list_contains(visited, reached)
)
SELECT old_id, reached AS final_id, len(visited)::INT AS hops, reached IS NULL AS cyclic
FROM renamings
LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT old_id FROM renamings)) USING (old_id)
