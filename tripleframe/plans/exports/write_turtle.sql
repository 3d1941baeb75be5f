SELECT if(subject_kind = 'bnode', regexp_replace(subject, '^b(\d)', 'B\1'), subject) AS subject,
       predicate,
       if(object_kind = 'bnode', regexp_replace(object, '^b(\d)', 'B\1'), object) AS object,
       if(object_kind = 'literal' AND object_lang IS NULL, object_datatype, NULL) AS object_datatype,
       if(object_kind = 'literal', object_lang, NULL) AS object_lang,
       subject_kind,
       object_kind
FROM quads
WHERE (subject_kind <> 'bnode' OR regexp_full_match(subject, '[\pL\d_]([\pL\d_.-]*[\pL\d_-])?'))
  AND (object_kind <> 'bnode' OR regexp_full_match(object, '[\pL\d_]([\pL\d_.-]*[\pL\d_-])?'))
  AND (object_kind <> 'literal' OR object_lang IS NULL
       OR regexp_full_match(object_lang, '[A-Za-z]+(-[A-Za-z0-9]+)*'))
