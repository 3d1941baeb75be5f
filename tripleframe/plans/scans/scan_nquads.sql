SELECT path AS source, graph, subject, predicate, object, object_datatype, object_lang
FROM @{parsed_dump_lines}
WHERE syntax = 'nquads' AND verdict <> 'empty'
QUALIFY bool_and(verdict = 'statement') OVER (PARTITION BY path)
