-- Ten rounds of k-means that compare every vector with every centroid.
WITH RECURSIVE vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), rounds AS (
    SELECT 0 AS step, list(point ORDER BY sha256('3:' || vec_id), point)[:8] AS centroids
    FROM vectors
    UNION ALL (
        WITH assigned AS (
            SELECT point,
                   [list_sum([(point[i] - c[i]) * (point[i] - c[i]) FOR i IN range(1, 65)])
                    FOR c IN centroids] AS gaps
            FROM rounds, vectors WHERE step < 10
        ), means AS (
            SELECT list_position(gaps, list_min(gaps)) AS place, axis,
                   sum(point[axis]) // count(*) - (sum(point[axis]) % count(*) < 0)::INT AS mean
            FROM assigned, range(1, 65) axes(axis) GROUP BY ALL
        ), moved AS (
            SELECT map(list(place), list(centroid)) AS places
            FROM (SELECT place, list(mean::BIGINT ORDER BY axis) AS centroid FROM means GROUP BY ALL)
        )
        SELECT step + 1, [coalesce(places[n], centroids[n]) FOR n IN range(1, len(centroids) + 1)]
        FROM rounds, moved WHERE step < 10
    )
), measured AS (
    SELECT vec_id, centroids,
           [list_sum([(point[i] - c[i]) * (point[i] - c[i]) FOR i IN range(1, 65)])
            FOR c IN centroids] AS gaps
    FROM rounds, vectors WHERE step = 10
), members AS (
    SELECT *, list_min(gaps)::BIGINT AS distance, list_position(gaps, distance) AS place
    FROM measured
)
SELECT vec_id, place - 1 AS cluster, distance,
       (sum(distance) OVER (PARTITION BY place))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroids[place], ',')) AS centroid_sha256
FROM members
