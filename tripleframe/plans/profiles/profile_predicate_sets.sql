WITH subjects AS (
    SELECT string_agg(DISTINCT predicate, ' ' ORDER BY predicate) AS predicate_set, count(*) AS size
    FROM quads
    GROUP BY subject, if(subject_kind = 'bnode', source, NULL)
)
SELECT predicate_set, count(*) AS subjects, sum(size)::BIGINT AS statements
FROM subjects
GROUP BY predicate_set
