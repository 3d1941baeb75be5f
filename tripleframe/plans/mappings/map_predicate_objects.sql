SELECT 'http://kg.example/employee/' || empno AS subject, s.*
FROM employees,
LATERAL (VALUES
    ('http://www.w3.org/2000/01/rdf-schema#label', ename),
    ('http://www.w3.org/2000/01/rdf-schema#label', email),
    ('http://kg.example/ns#knownAs', ename),
    ('http://kg.example/ns#knownAs', email),
    ('http://kg.example/ns#jobAtGrade' || grade, job)
) s(predicate, object)
WHERE predicate IS NOT NULL AND object IS NOT NULL
