SELECT NULL::VARCHAR AS graph, 'http://kg.example/employee/' || empno AS subject, s.*
FROM employees LEFT JOIN departments USING (deptno),
LATERAL (VALUES
    ('http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://kg.example/ns#Employee', NULL, NULL),
    ('http://kg.example/ns#bio', bio, NULL, 'en'),
    ('http://kg.example/ns#unitName', dname, NULL, NULL),
    ('http://kg.example/ns#hired', hiredate::VARCHAR, 'http://www.w3.org/2001/XMLSchema#date', NULL),
    ('http://kg.example/ns#grade', grade::VARCHAR, 'http://www.w3.org/2001/XMLSchema#integer', NULL)
) s(predicate, object, object_datatype, object_lang)
WHERE active AND object IS NOT NULL
