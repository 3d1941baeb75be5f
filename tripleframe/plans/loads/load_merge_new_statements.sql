WITH incoming AS (
    SELECT graph, subject, predicate, object, object_datatype, object_lang,
           graph_kind, subject_kind, object_kind,
           if('bnode' IN (graph_kind, subject_kind, object_kind), source, NULL) AS scope,
           min(source) AS first_source
    FROM @{dump_statements}
    GROUP BY ALL
)
SELECT i.* EXCLUDE (scope, first_source), first_source AS source
FROM incoming i
ANTI JOIN quads q
    ON q.subject = i.subject AND q.predicate = i.predicate AND q.object = i.object
    AND q.subject_kind = i.subject_kind AND q.object_kind = i.object_kind
    AND q.graph IS NOT DISTINCT FROM i.graph
    AND q.graph_kind IS NOT DISTINCT FROM i.graph_kind
    AND q.object_datatype IS NOT DISTINCT FROM i.object_datatype
    AND q.object_lang IS NOT DISTINCT FROM i.object_lang
    AND (i.scope IS NULL OR q.source = i.scope)
