SELECT object AS target, predicate, count(*) AS links, count(DISTINCT source) AS sources
FROM quads
WHERE object_kind = 'iri'
  AND regexp_matches(object, '^https?://')
  AND NOT starts_with(object, 'http://www.w3.org/')
  AND predicate NOT IN ('http://www.w3.org/1999/02/22-rdf-syntax-ns#type',
                        'http://www.w3.org/1999/02/22-rdf-syntax-ns#predicate')
  AND object NOT IN (SELECT subject FROM quads WHERE subject_kind = 'iri')
GROUP BY ALL
