SELECT 'http://kg.example/employee/' || empno AS subject,
       'http://kg.example/ns#' || name AS predicate,
       object,
       'http://www.w3.org/2001/XMLSchema#' || type AS object_datatype
FROM employees,
LATERAL (VALUES
    ('empno', empno::VARCHAR, NULL),
    ('ename', ename, NULL),
    ('deptno', deptno::VARCHAR, NULL),
    ('job', job, NULL),
    ('mgr', mgr::VARCHAR, NULL),
    ('grade', grade::VARCHAR, 'integer'),
    ('active', active::VARCHAR, 'boolean'),
    ('hiredate', hiredate::VARCHAR, NULL),
    ('sal', sal::VARCHAR, NULL),
    ('comm', printf('%f', comm), 'double'),
    ('fte', printf('%f', fte::DOUBLE), 'double'),
    ('email', email, NULL),
    ('homepage', homepage, NULL),
    ('bio', bio, NULL),
    ('badge', hex(badge), NULL),
    ('skills', to_json(skills)::VARCHAR, NULL),
    ('address', json_merge_patch('{}', to_json(address))::VARCHAR, NULL),
    ('updated_at', updated_at::VARCHAR, NULL)
) s(name, object, type)
WHERE object IS NOT NULL
