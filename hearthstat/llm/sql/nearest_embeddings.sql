SELECT q.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY q.vec_id ORDER BY list_distance(q.vector, c.vector), c.vec_id
       )::INTEGER AS rank,
       c.vec_id, list_distance(q.vector, c.vector) AS score
FROM usable_vectors q
JOIN usable_vectors c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
WHERE q.vec_id % 100 = 0
QUALIFY rank <= 10
