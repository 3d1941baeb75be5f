SELECT subject, predicate, object,
       nullif(object_datatype, 'http://www.w3.org/2001/XMLSchema#string') AS object_datatype,
       lower(object_lang) AS object_lang,
       subject_kind, object_kind,
       if('bnode' IN (subject_kind, object_kind), source, NULL) AS scope,
       count(*) AS copies,
       count(DISTINCT source) AS sources,
       min(loaded_at) AS first_loaded
FROM quads
GROUP BY ALL
