-- The distinct statements between two IRIs.
SELECT DISTINCT subject, predicate, object FROM quads WHERE subject_kind = 'iri' AND object_kind = 'iri'
