"""W3C R2RML support: parse mappings, run them as Spark expressions and joins, export and audit."""
