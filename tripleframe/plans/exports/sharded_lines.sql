WITH quads AS (
    SELECT * REPLACE (
        if(graph_kind = 'bnode', sha256(source || chr(10) || graph), graph) AS graph,
        if(subject_kind = 'bnode', sha256(source || chr(10) || subject), subject) AS subject,
        if(object_kind = 'bnode', sha256(source || chr(10) || object), object) AS object
    )
    FROM main.quads
)
SELECT line FROM @{write_nquads}
