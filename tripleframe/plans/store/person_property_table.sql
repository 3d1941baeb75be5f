SELECT subject AS person,
       min(object) FILTER (predicate = 'http://kg.example/ns#name' AND object_kind = 'literal') AS name,
       min(object) FILTER (predicate = 'http://kg.example/ns#born' AND object_kind = 'literal') AS born,
       min(object) FILTER (predicate = 'http://kg.example/ns#mbox' AND object_kind = 'iri') AS mailbox,
       min(object) FILTER (predicate = 'http://kg.example/ns#worksFor' AND object_kind = 'iri') AS employer,
       count(DISTINCT object) FILTER (predicate = 'http://kg.example/ns#knows' AND object_kind = 'iri')
           AS acquaintances
FROM quads
WHERE subject_kind = 'iri' AND subject IN (
    SELECT subject FROM @{iri_links}
    WHERE predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
      AND regexp_full_match(object, 'http://kg\.example/ns#(Person|Researcher|Engineer|Artist|Student)'))
GROUP BY subject
