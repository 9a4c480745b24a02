-- Each embedding's links, by a cosine of 0.9 or more, and the smallest id that it reaches through them.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id AS one_id, other.vec_id AS other_id
    FROM usable one JOIN usable other ON one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT vec_id, other_id FROM reached JOIN links ON one_id = target
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one_id = vec_id) AS n_links,
       min(target) AS component_id, min(target) = vec_id AS kept
FROM reached
GROUP BY vec_id
