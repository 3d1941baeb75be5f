WITH nodes AS (
    SELECT DISTINCT
           if(subject_kind = 'bnode', [source, subject], [subject]) AS subject,
           predicate,
           if(object_kind = 'bnode', [source, object], [object]) AS object
    FROM quads
    WHERE object_kind <> 'literal'
), classes AS (
    SELECT subject AS node, object[1] AS class
    FROM nodes
    WHERE predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND len(object) = 1
)
SELECT s.class AS subject_class, predicate, o.class AS object_class, count(*) AS links
FROM nodes
LEFT JOIN classes s ON s.node = subject
LEFT JOIN classes o ON o.node = object
WHERE predicate <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
GROUP BY ALL
