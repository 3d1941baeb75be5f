WITH RECURSIVE below AS (
    SELECT subject AS entity, source, object AS label
    FROM quads
    WHERE subject_kind = 'iri' AND object_kind = 'bnode'
    UNION
    SELECT entity, quads.source, object
    FROM below JOIN quads ON quads.source = below.source AND subject = label
    WHERE subject_kind = 'bnode' AND object_kind = 'bnode'
)
SELECT subject AS entity, source, subject, predicate, object FROM quads WHERE subject_kind = 'iri'
UNION ALL
SELECT entity, quads.source, subject, predicate, object
FROM below JOIN quads ON quads.source = below.source AND subject = label
WHERE subject_kind = 'bnode'
