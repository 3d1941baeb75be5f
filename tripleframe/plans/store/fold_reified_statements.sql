WITH nodes AS (
    SELECT source, subject AS node, subject_kind AS node_kind,
           list(DISTINCT object) FILTER (predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#subject') AS s,
           list(DISTINCT object) FILTER (predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#predicate') AS p,
           list(DISTINCT object) FILTER (predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#object') AS o
    FROM quads
    GROUP BY ALL
    HAVING bool_or(predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND object_kind = 'iri'
                   AND object = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#Statement')
), folded AS (
    SELECT source, node, node_kind,
           if(len(s) = 1, s[1], NULL) AS stated_subject,
           if(len(p) = 1, p[1], NULL) AS stated_predicate,
           if(len(o) = 1, o[1], NULL) AS stated_object
    FROM nodes
)
SELECT *, EXISTS (
    FROM quads
    WHERE quads.source = folded.source
      AND subject = stated_subject AND predicate = stated_predicate AND object = stated_object) AS asserted
FROM folded
