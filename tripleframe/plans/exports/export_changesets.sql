WITH latest AS (
    SELECT * FROM employee_changes
    WHERE op IN ('upsert', 'delete')
    QUALIFY 1 = row_number() OVER (PARTITION BY empno ORDER BY changed_at DESC, change_id DESC)
), states AS (
    SELECT 'removed' AS side, empno, ename, job, deptno FROM employees
    UNION ALL SELECT 'added', empno, ename, job, deptno FROM employees ANTI JOIN latest USING (empno)
    UNION ALL SELECT 'added', empno, ename, job, deptno FROM latest WHERE op = 'upsert'
)
SELECT min(side) AS change, 'http://kg.example/employee/' || empno AS subject, predicate, object
FROM states,
LATERAL (VALUES
    ('http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://kg.example/ns#Employee'),
    ('http://kg.example/ns#name', ename),
    ('http://kg.example/ns#job', job),
    ('http://kg.example/ns#department', 'http://kg.example/department/' || deptno)
) s(predicate, object)
WHERE object IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT side) = 1
