WITH checked AS (
    SELECT q.subject, q.predicate, q.object,
           CASE
               WHEN a.predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
                   THEN if(a.object = 'http://www.w3.org/2002/07/owl#FunctionalProperty', 'several_values', NULL)
               WHEN a.predicate <> 'http://www.w3.org/2000/01/rdf-schema#range' THEN NULL
               WHEN starts_with(a.object, 'http://www.w3.org/2001/XMLSchema#')
                   THEN if(q.object_datatype IS DISTINCT FROM a.object, 'wrong_datatype', NULL)
               WHEN q.object_kind = 'literal' THEN 'literal_for_resource'
           END AS rule
    FROM quads q JOIN ontology a ON a.subject = q.predicate
    WHERE q.subject_kind = 'iri'
)
SELECT subject, predicate, rule, count(DISTINCT object) AS offending, min(object) AS example
FROM checked
WHERE rule IS NOT NULL
GROUP BY ALL
HAVING rule <> 'several_values' OR offending > 1
