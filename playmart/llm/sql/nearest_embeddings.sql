WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT asked.vec_id AS query_id,
       (row_number() OVER (PARTITION BY asked.vec_id ORDER BY score DESC, held.vec_id))::INTEGER AS rank,
       held.vec_id, score
FROM vectors asked
JOIN vectors held ON held.vec_id <> asked.vec_id,
LATERAL (SELECT list_inner_product(asked.vector, held.vector)::BIGINT AS score)
WHERE asked.vec_id % 100 = 0
QUALIFY rank <= 10
