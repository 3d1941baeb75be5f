WITH totals AS (
    SELECT empno, ename, count(*) AS bookings, sum(minutes_booked) AS total, max(booked_on) AS last_day
    FROM employees JOIN assignments USING (empno)
    GROUP BY ALL
)
SELECT 'http://kg.example/employee/' || empno AS subject, s.*
FROM totals,
LATERAL (VALUES
    ('http://kg.example/ns#bookings', bookings::VARCHAR, 'http://www.w3.org/2001/XMLSchema#integer'),
    ('http://kg.example/ns#minutes', total::VARCHAR, NULL),
    ('http://kg.example/ns#lastBooked', last_day::VARCHAR, 'http://www.w3.org/2001/XMLSchema#date'),
    ('http://kg.example/ns#name', ename, NULL)
) s(predicate, object, object_datatype)
WHERE object IS NOT NULL
