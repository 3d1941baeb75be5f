WITH latest AS (
    SELECT *, [graph, subject, predicate, object, object_datatype, object_lang, object_kind] AS terms
    FROM @{latest_patches}
), store AS (
    SELECT *,
           CASE WHEN 'bnode' IN (if(graph IS NULL, NULL, graph_kind), subject_kind, object_kind) THEN []
                ELSE [graph, subject, predicate, object, object_datatype, object_lang, object_kind]
           END AS terms
    FROM quads
)
SELECT graph, subject, predicate, object, object_datatype, object_lang, object_kind, source
FROM store
ANTI JOIN (FROM latest WHERE NOT present) deleted ON store.terms IS NOT DISTINCT FROM deleted.terms
UNION ALL
SELECT graph, subject, predicate, object, object_datatype, object_lang, object_kind, 'patch'
FROM latest
ANTI JOIN store ON store.terms IS NOT DISTINCT FROM latest.terms
WHERE present
