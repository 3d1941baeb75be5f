WITH RECURSIVE steps AS (
    SELECT empno, mgr FROM employees WHERE mgr IN (SELECT empno FROM employees)
), chain AS (
    SELECT empno, mgr FROM steps
    UNION
    SELECT chain.empno, steps.mgr FROM chain JOIN steps ON steps.empno = chain.mgr
)
SELECT 'http://kg.example/employee/' || empno AS subject,
       'http://kg.example/ns#under' AS predicate,
       'http://kg.example/employee/' || mgr AS object
FROM chain
WHERE empno <> mgr
