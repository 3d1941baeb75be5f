WITH placed AS (
    SELECT empno, predicate, object, list_distinct(list_append(own, 'http://kg.example/graph/' || deptno)) AS graphs
    FROM employees,
    LATERAL (VALUES
        ('http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://kg.example/ns#Employee', []),
        ('http://kg.example/ns#name', ename, ['http://kg.example/ns#directory', 'default']),
        ('http://kg.example/ns#email', email, ['http://kg.example/ns#private']),
        ('http://kg.example/ns#job', job, ['http://kg.example/graph/' || deptno])
    ) s(predicate, object, own)
    WHERE object IS NOT NULL
)
SELECT nullif(unnest(if(graphs = [], ['default'], graphs)), 'default') AS graph,
       'http://kg.example/employee/' || empno AS subject, predicate, object
FROM placed
