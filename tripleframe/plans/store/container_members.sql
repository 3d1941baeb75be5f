WITH members AS (
    SELECT DISTINCT source, subject AS container, subject_kind AS container_kind,
           regexp_extract(predicate, '\d+$')::INTEGER AS position, object AS member
    FROM quads
    WHERE regexp_full_match(predicate, 'http://www\.w3\.org/1999/02/22-rdf-syntax-ns#_[1-9]\d{0,8}')
), types AS (
    SELECT source, subject AS container, subject_kind AS container_kind, min(object[-3:]) AS container_type
    FROM quads
    WHERE predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND object_kind = 'iri'
      AND regexp_full_match(object, 'http://www\.w3\.org/1999/02/22-rdf-syntax-ns#(Alt|Bag|Seq)')
    GROUP BY ALL
)
SELECT members.*, container_type,
       list_sort(list(position) OVER whole) = range(1, 1 + count(*) OVER whole) AS complete
FROM members LEFT JOIN types USING (source, container, container_kind)
WINDOW whole AS (PARTITION BY source, container, container_kind)
