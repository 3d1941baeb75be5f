SELECT 'http://kg.example/employee/' || empno AS subject, s.*
FROM employees,
LATERAL (VALUES
    ('http://kg.example/ns#homepage', homepage, NULL, NULL, 'iri', NULL),
    ('http://kg.example/ns#name', ename, NULL, 'en-GB', 'literal', NULL),
    ('http://kg.example/ns#salary', sal::VARCHAR, 'http://www.w3.org/2001/XMLSchema#decimal', NULL, 'literal', NULL),
    ('http://kg.example/ns#grade', grade::VARCHAR, 'http://www.w3.org/2001/XMLSchema#short', NULL, 'literal', NULL),
    ('http://kg.example/ns#position', NULL, NULL, NULL, 'bnode', 'v' || hex(job))
) s(predicate, object, object_datatype, object_lang, object_kind, blank_label)
WHERE coalesce(object, blank_label) IS NOT NULL
