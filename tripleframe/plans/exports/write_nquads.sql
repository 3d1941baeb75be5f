SELECT concat_ws(' ', subject, predicate, object, graph, '.') AS line FROM @{spelled_terms}
