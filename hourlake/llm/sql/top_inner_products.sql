WITH points AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT
        asked.vec_id AS query_id, other.vec_id,
        list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.vector, other.vector)])::BIGINT AS score
    FROM points AS asked JOIN points AS other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
