WITH based AS (SELECT *, 'http://kg.example/.well-known/genid/' AS base FROM quads)
SELECT if(graph_kind = 'bnode', base || sha256(source || chr(10) || graph), graph) AS graph,
       if(subject_kind = 'bnode', base || sha256(source || chr(10) || subject), subject) AS subject,
       predicate,
       if(object_kind = 'bnode', base || sha256(source || chr(10) || object), object) AS object,
       object_datatype, object_lang
FROM based
