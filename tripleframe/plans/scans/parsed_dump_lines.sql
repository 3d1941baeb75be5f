-- The parsed lines of the N-Triples and N-Quads dumps.
WITH raw_lines AS (
    SELECT *, if(path ILIKE '%.nt', 'ntriples', 'nquads') AS syntax
    FROM dump_lines
    WHERE path ILIKE '%.nt' OR path ILIKE '%.nq'
)
SELECT * FROM @{parsed_lines}
