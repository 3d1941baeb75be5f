WITH judged AS (SELECT *, verdict IN ('space_in_iri', 'bad_syntax') AS bad FROM @{parsed_dump_lines})
SELECT path,
       NOT bool_or(bad) AS passes,
       count(*) FILTER (verdict = 'statement') AS statements,
       count(*) FILTER (bad) AS bad_lines,
       min(line_no) FILTER (bad) AS first_bad_line
FROM judged
GROUP BY path
