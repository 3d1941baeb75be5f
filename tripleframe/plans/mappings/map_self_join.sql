SELECT 'http://kg.example/employee/' || staff.empno AS subject,
       'http://kg.example/ns#reportsTo' AS predicate,
       'http://kg.example/employee/' || manager.empno AS object
FROM employees staff JOIN employees manager ON staff.mgr = manager.empno
UNION ALL
SELECT 'http://kg.example/employee/' || empno,
       'http://kg.example/ns#band',
       'http://kg.example/band/' || deptno || '/' || grade
FROM employees
WHERE deptno IS NOT NULL AND grade IS NOT NULL
