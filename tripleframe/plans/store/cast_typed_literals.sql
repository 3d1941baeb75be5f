WITH typed AS (
    SELECT *, replace(object_datatype, 'http://www.w3.org/2001/XMLSchema#', '') AS type,
           regexp_extract(
               object,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?'
                   || '(?:Z|(?:\+|(-))((?:0\d|1[0-3]):[0-5]\d|14:00))?$',
               ['local', 'fraction', 'sign', 'zone']) AS stamp
    FROM quads
    WHERE starts_with(object_datatype, 'http://www.w3.org/2001/XMLSchema#')
), cast_values AS (
    SELECT subject, predicate, object, object_datatype,
           CASE WHEN type = 'integer' AND regexp_full_match(object, '[+-]?\d+')
                THEN try_cast(object AS BIGINT) END AS as_integer,
           CASE WHEN type = 'decimal' AND regexp_full_match(object, '[+-]?(\d+\.?\d*|\.\d+)')
                THEN try_cast(object AS DECIMAL(38, 10)) END AS as_decimal,
           CASE WHEN type = 'double'
                 AND regexp_full_match(object, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|INF)|NaN')
                THEN try_cast(object AS DOUBLE) END AS as_double,
           CASE WHEN type = 'boolean' AND object IN ('true', 'false', '1', '0')
                THEN object IN ('true', '1') END AS as_boolean,
           CASE WHEN type = 'date' AND regexp_full_match(object, '\d{4}-\d\d-\d\d') AND object >= '0001'
                THEN try_cast(object AS DATE) END AS as_date,
           CASE WHEN type = 'dateTime' AND object >= '0001'
                THEN try_cast(stamp.local || stamp.fraction AS TIMESTAMP)
                     - coalesce(try_cast(stamp.sign || stamp.zone AS INTERVAL), INTERVAL 0 MINUTE)
           END AS as_time
    FROM typed
    WHERE type IN ('integer', 'decimal', 'double', 'boolean', 'date', 'dateTime')
)
SELECT subject, predicate, object, object_datatype,
       concat(as_integer, as_decimal, as_double, as_boolean, as_date, as_time) <> '' AS well_typed,
       as_integer, as_decimal, as_double, as_boolean, as_date, as_time
FROM cast_values
