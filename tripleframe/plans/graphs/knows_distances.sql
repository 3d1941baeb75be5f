WITH RECURSIVE edges AS (
    SELECT DISTINCT unnest([subject, object]) AS one, unnest([object, subject]) AS other
    FROM @{iri_links}
    WHERE predicate = 'http://kg.example/ns#knows' AND subject <> object
), reached(person, hops, via) USING KEY (person) AS (
    (SELECT one, 0, NULL::VARCHAR FROM edges GROUP BY one ORDER BY count(*) DESC, one LIMIT 1)
    UNION ALL
    SELECT other, r.hops + 1, min(one)
    FROM reached r
    JOIN edges ON one = r.person
    ANTI JOIN recurring.reached known ON known.person = other
    GROUP BY other, r.hops
)
SELECT * FROM reached
