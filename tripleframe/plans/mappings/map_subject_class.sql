SELECT 'http://kg.example/project/' || projno AS subject,
       'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS predicate,
       unnest(['http://kg.example/ns#Project', 'http://kg.example/ns#Activity']) AS object
FROM projects
