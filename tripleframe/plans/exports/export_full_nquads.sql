WITH generated(graph, subject, predicate, object) AS (
    SELECT NULL, 'http://kg.example/department/' || deptno,
           unnest(['http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://kg.example/ns#name']),
           unnest(['http://kg.example/ns#Department', dname])
    FROM departments
    UNION ALL
    SELECT 'http://kg.example/ns#staff', 'http://kg.example/employee/' || empno,
           unnest(['http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://kg.example/ns#name',
                   'http://kg.example/ns#department']),
           unnest(['http://kg.example/ns#Employee', ename, 'http://kg.example/department/' || d.deptno])
    FROM employees e LEFT JOIN departments d ON d.deptno = e.deptno
    UNION ALL
    SELECT 'http://kg.example/ns#planning', 'http://kg.example/project/' || projno,
           unnest(['http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://kg.example/ns#title',
                   'http://kg.example/ns#lead']),
           unnest(['http://kg.example/ns#Project', title, 'http://kg.example/employee/' || empno])
    FROM projects LEFT JOIN employees ON empno = lead_empno
)
SELECT *, NULL::VARCHAR AS object_datatype, NULL::VARCHAR AS object_lang
FROM generated
WHERE object IS NOT NULL
