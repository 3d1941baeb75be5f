WITH links AS @{iri_links}, folded AS (
    SELECT subject AS person,
           translate(object, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mailbox
    FROM links
    WHERE predicate = 'http://kg.example/ns#mbox'
)
SELECT empno, min(person) AS person, count(DISTINCT person) AS matches,
       count(DISTINCT created.subject) AS works
FROM employees
LEFT JOIN folded ON mailbox = 'mailto:'
    || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
LEFT JOIN links created
    ON created.predicate = 'http://kg.example/ns#creator' AND created.object = folded.person
GROUP BY empno
