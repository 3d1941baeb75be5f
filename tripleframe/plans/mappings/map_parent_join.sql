SELECT 'http://kg.example/employee/' || empno AS subject,
       'http://kg.example/ns#worksOn' AS predicate,
       'http://kg.example/project/' || projno AS object
FROM assignments JOIN projects USING (deptno, code)
WHERE empno IS NOT NULL
