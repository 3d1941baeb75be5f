WITH RECURSIVE edges AS (
    SELECT subject, object FROM @{iri_links} WHERE predicate = 'http://kg.example/ns#partOf'
), paths(entity, ancestor, hops) USING KEY (entity, ancestor) AS (
    SELECT subject, object, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.entity, edges.object, p.hops + 1
    FROM paths p
    JOIN edges ON edges.subject = p.ancestor
    ANTI JOIN recurring.paths known ON known.entity = p.entity AND known.ancestor = edges.object
)
SELECT * FROM paths WHERE entity <> ancestor
