-- The statements that a lenient read takes from the dumps.
SELECT *, path AS source FROM @{parsed_dump_lines} WHERE verdict IN ('statement', 'space_in_iri')
