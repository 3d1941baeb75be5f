SELECT 'http://kg.example/order/' || l_orderkey || '/line/' || l_linenumber AS subject,
       count(*) AS source_rows,
       count(DISTINCT [l_partkey, l_suppkey]) AS variants
FROM lineitem
WHERE l_linenumber IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
