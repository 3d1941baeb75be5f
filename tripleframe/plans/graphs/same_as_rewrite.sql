WITH clusters AS @{same_as_clusters}
SELECT coalesce(if(subject_kind = 'iri', s.canonical, NULL), subject) AS subject,
       predicate,
       coalesce(if(object_kind = 'iri', o.canonical, NULL), object) AS object,
       object_datatype, object_lang, subject_kind, object_kind,
       if('bnode' IN (subject_kind, object_kind), source, NULL) AS scope,
       count(*) AS copies
FROM quads
LEFT JOIN clusters s ON s.entity = subject
LEFT JOIN clusters o ON o.entity = object
WHERE predicate <> 'http://www.w3.org/2002/07/owl#sameAs'
GROUP BY ALL
