SELECT subject, object AS label, lower(object_lang) AS lang
FROM quads
WHERE predicate = 'http://www.w3.org/2000/01/rdf-schema#label'
  AND subject_kind = 'iri' AND object_kind = 'literal'
QUALIFY 1 = row_number() OVER (
    PARTITION BY subject
    ORDER BY CASE WHEN lang = 'de' THEN 0 WHEN lang LIKE 'de-%' THEN 1
                  WHEN lang = 'en' THEN 2 WHEN lang LIKE 'en-%' THEN 3
                  WHEN lang IS NULL THEN 4 ELSE 5 END,
             object, lang)
