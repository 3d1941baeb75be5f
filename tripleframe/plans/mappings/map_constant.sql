SELECT s.*
FROM (SELECT 'http://kg.example/project/' || projno AS project FROM projects),
LATERAL (VALUES
    ('http://kg.example/catalog', 'http://kg.example/ns#lists', project, NULL, NULL, 'iri'),
    ('http://kg.example/catalog', 'http://kg.example/ns#publisher', 'http://kg.example/office', NULL, NULL, 'iri'),
    (project, 'http://kg.example/ns#status', 'planned', NULL, 'en', 'literal'),
    (project, 'http://kg.example/ns#schemaVersion', '2', 'http://www.w3.org/2001/XMLSchema#integer', NULL, 'literal')
) s(subject, predicate, object, object_datatype, object_lang, object_kind)
