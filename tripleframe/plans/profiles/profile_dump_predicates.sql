SELECT predicate, object_kind, object_datatype, lower(object_lang) AS lang,
       count(*) AS statements,
       count(DISTINCT source) AS files,
       count(DISTINCT [subject, if(subject_kind = 'bnode', source, NULL)]) AS subjects,
       max(length(object))::INTEGER AS longest_object
FROM @{dump_statements}
GROUP BY ALL
