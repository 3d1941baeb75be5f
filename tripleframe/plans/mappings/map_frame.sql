WITH generated AS (
    SELECT s.*
    FROM (SELECT 'http://kg.example/employee/' || empno AS employee,
                 'http://kg.example/department/' || deptno AS department,
                 minutes_booked::VARCHAR AS booked
          FROM assignments),
    LATERAL (VALUES
        (employee, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://kg.example/ns#Employee', NULL),
        (employee, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://kg.example/ns#Person', NULL),
        (employee, 'http://kg.example/ns#booked', booked, 'http://www.w3.org/2001/XMLSchema#integer'),
        (department, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://kg.example/ns#Department', NULL),
        (department, 'http://kg.example/ns#staffedBy', employee, NULL)
    ) s(subject, predicate, object, object_datatype)
)
SELECT * FROM generated WHERE subject IS NOT NULL AND object IS NOT NULL
