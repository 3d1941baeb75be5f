WITH created AS (
    SELECT subject AS work, object AS person
    FROM @{dump_statements}
    WHERE predicate = 'http://kg.example/ns#creator' AND subject_kind = 'iri' AND object_kind = 'iri'
)
SELECT DISTINCT a.person AS subject, 'http://kg.example/ns#coauthor' AS predicate, b.person AS object
FROM created a JOIN created b ON a.work = b.work AND a.person < b.person
