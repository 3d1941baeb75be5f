WITH encoded AS (
    SELECT *,
           [array_to_string([
                if(regexp_matches(c, '[\x{A0}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFEF}\x{10000}-\x{DFFFD}]'),
                   c, url_encode(c))
                FOR c IN string_split(text, '')], '')
            FOR text IN [job, ename]] AS safe
    FROM employees
)
SELECT 'http://kg.example/employee/' || empno AS subject, s.*
FROM encoded,
LATERAL (VALUES
    ('http://kg.example/ns#post', 'http://kg.example/post/' || deptno || '/' || safe[1] || '#' || safe[2], 'iri'),
    ('http://kg.example/ns#caption', ename || ' {' || job || '}', 'literal')
) s(predicate, object, object_kind)
WHERE object IS NOT NULL
