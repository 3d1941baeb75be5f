SELECT 'http://kg.example/ns#documents' AS graph,
       'http://kg.example/document/' || doc_id AS subject,
       'http://kg.example/ns#text' AS predicate,
       text AS object,
       NULL AS object_datatype,
       if(regexp_full_match(lang, '[A-Za-z]+(-[A-Za-z0-9]+)*'), lang, NULL) AS object_lang
FROM documents
WHERE text IS NOT NULL
UNION ALL
SELECT NULL, 'http://kg.example/page/' || page_id, 'http://kg.example/ns#html', html,
       'http://www.w3.org/1999/02/22-rdf-syntax-ns#HTML', NULL
FROM pages
WHERE html IS NOT NULL
