WITH RECURSIVE edges AS (
    SELECT unnest([subject, object]) AS one, unnest([object, subject]) AS other
    FROM @{iri_links}
    WHERE predicate = 'http://www.w3.org/2002/07/owl#sameAs'
), connected(entity, member) AS (
    SELECT one, one FROM edges
    UNION
    SELECT entity, other FROM connected JOIN edges ON one = member
)
SELECT entity, min(member) AS canonical, count(*) AS cluster_size FROM connected GROUP BY entity
