-- Each term of each quads row as N-Quads spells it.
WITH bracketed AS (
    SELECT *,
           ['<' || array_to_string([
                if(unicode(c) BETWEEN 0 AND 32 OR (c <> '' AND contains('\<>"{}|^`', c)),
                   printf('\u%04X', unicode(c)), c)
                FOR c IN string_split(text, '')], '') || '>'
            FOR text IN [graph, subject, predicate, if(object_kind = 'iri', object, ''), object_datatype]
           ] AS iri,
           replace(replace(replace(replace(object, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r')
               AS escaped
    FROM quads
)
SELECT if(graph_kind = 'bnode', '_:' || graph, iri[1]) AS graph,
       if(subject_kind = 'bnode', '_:' || subject, iri[2]) AS subject,
       iri[3] AS predicate,
       CASE object_kind
           WHEN 'iri' THEN iri[4]
           WHEN 'bnode' THEN '_:' || object
           ELSE '"' || escaped || '"' || coalesce('@' || object_lang, '^^' || iri[5], '')
       END AS object
FROM bracketed
