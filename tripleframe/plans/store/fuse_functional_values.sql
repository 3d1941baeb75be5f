SELECT subject, predicate, object,
       count(DISTINCT source) AS votes,
       count(*) OVER (PARTITION BY subject, predicate) AS candidates
FROM quads
WHERE subject_kind = 'iri' AND predicate IN (
    SELECT subject FROM ontology
    WHERE predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
      AND object = 'http://www.w3.org/2002/07/owl#FunctionalProperty')
GROUP BY subject, predicate, object
QUALIFY 1 = row_number() OVER (
    PARTITION BY subject, predicate ORDER BY votes DESC, max(loaded_at) DESC, object)
