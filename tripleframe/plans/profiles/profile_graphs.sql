SELECT if(graph_kind = 'iri', graph, NULL) AS graph,
       count(*) AS statements,
       count(*) FILTER (object_kind = 'literal') AS literals,
       count(DISTINCT subject) FILTER (subject_kind = 'iri') AS entities,
       count(DISTINCT [source, subject]) FILTER (subject_kind = 'bnode') AS blank_subjects,
       count(DISTINCT predicate) AS predicates,
       count(DISTINCT object) FILTER (
           predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND object_kind = 'iri') AS classes,
       count(DISTINCT source) AS sources
FROM quads
GROUP BY 1
