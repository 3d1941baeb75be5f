SELECT path, line_no, verdict AS reason, line
FROM @{parsed_dump_lines}
WHERE verdict IN ('space_in_iri', 'bad_syntax')
