-- The deciding patch of each statement.
WITH raw_lines AS (SELECT *, 'nquads' AS syntax FROM patch_lines WHERE op IN ('A', 'D'))
SELECT graph, subject, predicate, object, object_datatype, object_lang, object_kind,
       op = 'A' AS present, patch_id, changed_at
FROM @{parsed_lines}
WHERE verdict = 'statement' AND 'bnode' NOT IN (coalesce(graph_kind, ''), subject_kind, object_kind)
QUALIFY 1 = row_number() OVER (
    PARTITION BY graph, subject, predicate, object, object_datatype, object_lang, object_kind
    ORDER BY changed_at DESC, patch_id DESC)
