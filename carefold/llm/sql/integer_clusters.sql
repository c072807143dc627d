WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), points AS (
    SELECT vec_id, unnest(range(64)) AS axis, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS place FROM vectors
), seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster
    FROM vectors QUALIFY cluster < 16
), centroids AS (
    SELECT 0 AS moves, cluster, axis, place AS centre FROM seeds JOIN points USING (vec_id)
    UNION ALL
    SELECT moves + 1, cluster, axis, coalesce((total - (total % members + members) % members) // members, centre)::BIGINT
    FROM centroids LEFT JOIN (
        SELECT cluster, axis, sum(place) AS total, count(*) AS members
        FROM points JOIN (
            SELECT vec_id, cluster FROM points JOIN centroids USING (axis) GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((place - centre) * (place - centre)), cluster) = 1
        ) USING (vec_id)
        GROUP BY cluster, axis
    ) USING (cluster, axis)
    WHERE moves < 3
), assigned AS (
    SELECT vec_id, cluster, sum((place - centre) * (place - centre))::BIGINT AS distance
    FROM points JOIN centroids USING (axis) WHERE moves = 3 GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), digests AS (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids WHERE moves = 3 GROUP BY cluster
)
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned JOIN digests USING (cluster)
