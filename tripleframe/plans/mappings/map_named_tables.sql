WITH named(path, name) AS (
    SELECT 'employee/' || empno, ename FROM employees
    UNION ALL SELECT 'department/' || deptno, dname FROM departments
    UNION ALL SELECT 'project/' || projno, title FROM projects
)
SELECT 'http://kg.example/' || path AS subject,
       'http://www.w3.org/2000/01/rdf-schema#label' AS predicate,
       name AS object
FROM named
WHERE name IS NOT NULL
