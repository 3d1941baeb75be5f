-- The verdict and the terms of each row of raw_lines (syntax, line), which the caller defines.
WITH tokens AS (
    SELECT *,
           regexp_extract_all(
               regexp_replace(line, '^\x{FEFF}|\r$', '', 'g'),
               '<[^>]*>|"(?:[^"\\]|\\.)*"|_:[^\s<"]*[^\s<".]|@[A-Za-z0-9-]+|\^\^|#.*|[^ \t]'
           ) AS token
    FROM raw_lines
), shaped AS (
    SELECT *,
           array_to_string([
               CASE
                   WHEN regexp_full_match(t, '<(?:[^\x00-\x1F<>"{}|^`\\]|\\u[[:xdigit:]]{4}|\\U[[:xdigit:]]{8})*>')
                    AND regexp_matches(t, '^<[A-Za-z ][A-Za-z0-9+. -]*:')
                       THEN if(contains(t, ' '), 'i', 'I')
                   WHEN regexp_full_match(t, '"(?:[^"\\\n\r]|\\[tbnrf"''\\]|\\u[[:xdigit:]]{4}|\\U[[:xdigit:]]{8})*"')
                       THEN 'L'
                   WHEN regexp_full_match(t, '_:[\pL0-9_][\pL0-9_.-]*') THEN 'B'
                   WHEN regexp_full_match(t, '@[A-Za-z]+(-[A-Za-z0-9]+)*|\^\^|#.*|\.') THEN t[1]
                   ELSE '?'
               END FOR t IN token], '') AS shape,
           [array_to_string([
               CASE
                   WHEN piece[1] <> '\' THEN piece
                   WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INTEGER)
                   ELSE translate(piece[2], 'tbnrf', chr(9) || chr(8) || chr(10) || chr(13) || chr(12))
               END FOR piece IN regexp_extract_all(
                   CASE t[1] WHEN '_' THEN t[3:] WHEN '@' THEN t[2:] ELSE t[2:-2] END,
                   '[^\\]+|\\u[[:xdigit:]]{4}|\\U[[:xdigit:]]{8}|\\.')], '') FOR t IN token] AS term
    FROM tokens
), placed AS (
    SELECT *, CASE shape[4] WHEN '@' THEN 5 WHEN '^' THEN 6 ELSE 4 END AS graph_at,
           MAP {'I': 'iri', 'i': 'iri', 'B': 'bnode', 'L': 'literal'} AS kind
    FROM shaped
)
SELECT * EXCLUDE (token, shape, term, graph_at, kind),
       CASE
           WHEN line IS NULL THEN 'bad_syntax'
           WHEN coalesce(shape, '') IN ('', '#') THEN 'empty'
           WHEN NOT regexp_full_match(upper(shape), '[IB]I([IB]|L(@|\^I)?)[IB]?\.#?') THEN 'bad_syntax'
           WHEN syntax = 'ntriples' AND shape[graph_at] <> '.' THEN 'bad_syntax'
           WHEN contains(shape, 'i') THEN 'space_in_iri'
           ELSE 'statement'
       END AS verdict,
       if(shape[graph_at] <> '.', term[graph_at], NULL) AS graph,
       term[1] AS subject,
       term[2] AS predicate,
       coalesce(term[3], '') AS object,
       if(shape[4] = '^', term[5], NULL) AS object_datatype,
       if(shape[4] = '@', term[4], NULL) AS object_lang,
       kind[shape[graph_at]] AS graph_kind,
       kind[shape[1]] AS subject_kind,
       kind[shape[3]] AS object_kind
FROM placed
