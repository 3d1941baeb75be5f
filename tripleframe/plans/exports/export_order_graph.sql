WITH generated(subject, predicate, object, object_datatype) AS (
    SELECT 'http://kg.example/customer/' || c_custkey,
           unnest(['http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://kg.example/ns#name']),
           unnest(['http://kg.example/ns#Customer', c_name]),
           NULL
    FROM customer
    UNION ALL
    SELECT 'http://kg.example/order/' || o_orderkey,
           unnest(['http://kg.example/ns#total', 'http://kg.example/ns#customer',
                   'http://www.w3.org/1999/02/22-rdf-syntax-ns#type']),
           unnest([printf('%f', o_totalprice), 'http://kg.example/customer/' || c_custkey,
                   'http://kg.example/ns#Order']),
           unnest(['http://www.w3.org/2001/XMLSchema#double'])
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
    UNION ALL
    SELECT 'http://kg.example/order/' || l_orderkey || '/line/' || l_linenumber,
           unnest(['http://kg.example/ns#quantity', 'http://kg.example/ns#part',
                   'http://kg.example/ns#order']),
           unnest([printf('%f', l_quantity), 'http://kg.example/part/' || l_partkey,
                   'http://kg.example/order/' || o_orderkey]),
           unnest(['http://www.w3.org/2001/XMLSchema#double'])
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
)
SELECT * FROM generated WHERE subject IS NOT NULL AND object IS NOT NULL
