WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           CAST(floor(64 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS value
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
),
scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           CAST(sum(asking.value * other.value) AS BIGINT) AS score
    FROM components AS asking JOIN components AS other USING (place)
    WHERE asking.vec_id % 20 = 0 AND asking.vec_id <> other.vec_id
    GROUP BY ALL
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
