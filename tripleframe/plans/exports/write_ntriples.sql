SELECT concat_ws(' ', subject, predicate, object, '.') AS line FROM @{spelled_terms}
