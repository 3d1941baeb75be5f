SELECT 'http://kg.example/booking/' || empno || '/' || deptno AS subject, s.*
FROM assignments,
LATERAL (VALUES
    ('http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://kg.example/ns#Booking'),
    ('http://kg.example/ns#duty', duty),
    ('http://kg.example/ns#code', code),
    ('http://kg.example/ns#day', 'http://kg.example/day/' || booked_on)
) s(predicate, object)
WHERE subject IS NOT NULL AND object IS NOT NULL
