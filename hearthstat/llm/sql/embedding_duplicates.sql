WITH RECURSIVE links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable_vectors a
    JOIN usable_vectors b ON a.vec_id <> b.vec_id AND len(a.vector) = len(b.vector)
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, vec_id = component_id AS kept
FROM reached r
GROUP BY vec_id
