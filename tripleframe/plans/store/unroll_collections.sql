WITH RECURSIVE cells AS (
    SELECT source, subject AS cell,
           list(DISTINCT [object, object_kind])
               FILTER (predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#first') AS firsts,
           list(DISTINCT [object, object_kind])
               FILTER (predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#rest') AS rests
    FROM quads
    WHERE subject_kind = 'bnode'
    GROUP BY ALL
    HAVING len(firsts) = 1 AND len(rests) = 1
), walk AS (
    SELECT source, cell AS head, [cell] AS visited, firsts[1] AS item, rests[1] AS rest
    FROM cells
    WHERE EXISTS (
        FROM quads
        WHERE quads.source = cells.source AND object = cell AND object_kind = 'bnode'
          AND predicate <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#rest')
    UNION ALL
    SELECT walk.source, head, list_append(visited, cell), firsts[1], rests[1]
    FROM walk JOIN cells ON cells.source = walk.source AND cell = rest[1]
    WHERE rest[2] = 'bnode' AND NOT list_contains(visited, cell)
)
SELECT source, head, len(visited)::INTEGER AS position, walk.item[1] AS item, walk.item[2] AS item_kind
FROM walk
QUALIFY bool_or(rest = ['http://www.w3.org/1999/02/22-rdf-syntax-ns#nil', 'iri']) OVER (PARTITION BY source, head)
