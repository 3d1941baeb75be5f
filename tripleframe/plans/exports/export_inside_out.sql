SELECT '<http://kg.example/employee/' || empno || '> <' || predicate || '> ' || object || ' .' AS line
FROM employees,
LATERAL (VALUES
    ('http://www.w3.org/1999/02/22-rdf-syntax-ns#type', '<http://kg.example/ns#Employee>'),
    ('http://kg.example/ns#name',
     '"' || replace(replace(replace(replace(ename, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"'),
    ('http://kg.example/ns#department', '<http://kg.example/department/' || deptno || '>')
) s(predicate, object)
WHERE object IS NOT NULL
