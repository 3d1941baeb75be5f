WITH RECURSIVE facts AS (
    SELECT subject, predicate, object, subject_kind, object_kind FROM quads
    UNION
    SELECT f.subject, a.object, f.object, subject_kind, object_kind
    FROM facts f JOIN ontology a ON a.subject = f.predicate
    WHERE a.predicate = 'http://www.w3.org/2000/01/rdf-schema#subPropertyOf'
), direct(entity, class_iri) AS (
    SELECT f.subject, a.object
    FROM facts f JOIN ontology a ON a.subject = f.predicate
    WHERE a.predicate = 'http://www.w3.org/2000/01/rdf-schema#domain' AND subject_kind = 'iri'
    UNION
    SELECT f.object, a.object
    FROM facts f JOIN ontology a ON a.subject = f.predicate
    WHERE a.predicate = 'http://www.w3.org/2000/01/rdf-schema#range' AND object_kind = 'iri'
      AND NOT starts_with(a.object, 'http://www.w3.org/2001/XMLSchema#')
    UNION
    SELECT subject, object
    FROM facts
    WHERE predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
      AND subject_kind = 'iri' AND object_kind = 'iri'
), classes AS (
    SELECT * FROM direct
    UNION
    SELECT entity, a.object
    FROM classes JOIN ontology a ON a.subject = class_iri
    WHERE a.predicate = 'http://www.w3.org/2000/01/rdf-schema#subClassOf'
)
SELECT *, EXISTS (
    FROM @{iri_links}
    WHERE subject = entity AND object = class_iri
      AND predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type') AS asserted
FROM classes
