WITH shortest AS (
    SELECT *,
           [text FOR text IN [printf('%.' || places || 'E', comm) FOR places IN range(1, 17)]
            IF text::DOUBLE = comm][1] AS scientific
    FROM employees
)
SELECT 'http://kg.example/employee/' || empno AS subject,
       'http://kg.example/ns#' || name AS predicate,
       object,
       'http://www.w3.org/2001/XMLSchema#' || type AS object_datatype
FROM shortest,
LATERAL (VALUES
    ('empno', empno::VARCHAR, 'integer'),
    ('sal', regexp_replace(sal::VARCHAR, '0$', ''), 'decimal'),
    ('comm', if(isnan(comm), 'NaN', regexp_replace(upper(scientific), 'E\+?(-?)0*(\d)', 'E\1\2')), 'double'),
    ('hiredate', hiredate::VARCHAR, 'date'),
    ('updated_at', replace(updated_at::VARCHAR, ' ', 'T'), 'dateTime'),
    ('badge', hex(badge), 'hexBinary')
) s(name, object, type)
WHERE object IS NOT NULL
