"""Documents held in a table. All malformed texts here are made up for the tests."""

from collections import defaultdict
from datetime import datetime

import pytest

from tests.naive_rdfxml import naive_rdfxml
from tests.naive_turtle import MalformedTurtleError, NaiveTurtleParser
from tests.support import row_multiset, physical_plan, run_sql, read_table_rows
from tripleframe import ReadOptions, check_documents, document_statements
from tripleframe.errors import FileTypeError
from tripleframe.model import STATEMENT_COLUMNS
from tripleframe.operators.versions import diff_versions
from tripleframe.plans.scans import jobs
from tripleframe.plans.tables import load_equivalent_sql
from tripleframe.sources.documents import EXPAND_PREFIX_OPTIONS, document_declarations


def create_documents_df(spark, files: dict):
    return spark.createDataFrame(list(files.items()), "path string, content string")


def parse_with_reference(data_dir, extensions, **options):
    """Map each path with a matching extension to its parsed rows or its error line number."""
    results = {}
    for file in read_table_rows(data_dir, "rdf_files"):
        path = file["path"].lower()
        if file["content"] is not None and path.endswith(extensions):
            parser_options = {
                "graphs": path.endswith(".trig"),
                "expand": False,
            } | options
            try:
                results[file["path"]] = NaiveTurtleParser(
                    file["content"], **parser_options
                ).read()
            except MalformedTurtleError as error:
                results[file["path"]] = error.args[0]
    return results


def xml_statements(data_dir):
    files = (
        file
        for file in read_table_rows(data_dir, "rdf_files")
        if file["content"] is not None
    )
    xml_files = (
        file for file in files if file["path"].lower().endswith((".rdf", ".xml"))
    )
    return [
        (file["path"], None, *row)
        for file in xml_files
        for row in naive_rdfxml(file["content"])
    ]


def test_check_documents_reports_status_for_every_document(spark):
    files = {
        "a.TTL": "\ufeff:s :p 1, 2 .",
        "empty.ttl": "",
        "empty.nt": "",
        "empty.rdf": "",
        "page.rdf": "<html><body><h1>Not Found</h1></body></html>",
        "lost.ttl": None,
        "lost.dat": None,
        "a.ttl.bak": ":s :p 1 .",
        "cut.trig": ":s :p 1 .\n:g {",
        "mixed.nq": "<x:s> <x:p> <x:o> .\njunk\n",
    }
    status_df = check_documents(create_documents_df(spark, files))
    assert row_multiset(
        status_df.select("path", "syntax", "status", "error_line", "statements")
    ) == row_multiset(
        [
            ("a.TTL", "turtle", "loaded", None, 2),
            ("empty.ttl", "turtle", "loaded", None, 0),
            ("empty.nt", "ntriples", "loaded", None, 0),
            ("empty.rdf", "rdfxml", "malformed", None, 0),
            ("page.rdf", "rdfxml", "malformed", None, 0),
            ("lost.ttl", "turtle", "missing", None, 0),
            ("lost.dat", None, "missing", None, 0),
            ("a.ttl.bak", None, "unknown_type", None, 0),
            ("cut.trig", "trig", "malformed", 2, 0),
            ("mixed.nq", "nquads", "malformed", 2, 0),
        ]
    )


def test_lenient_read_drops_bad_ntriples_lines_but_entire_turtle_documents(spark):
    files = {
        "a.nt": "<x:a b> <x:p> <x:o> .\njunk",
        "b.ttl": "<c d> :p 1 .",
        "c.ttl": ":s :p 1 . ?",
    }
    statements_df = document_statements(
        create_documents_df(spark, files), ReadOptions(strict_parsing=False)
    )
    assert row_multiset(statements_df.select("path", "subject")) == row_multiset(
        [("a.nt", "x:a b"), ("b.ttl", "c d")]
    )


def test_documents_spanning_batches_preserve_passthrough_columns(spark):
    sizes = {"a.ttl": 3, "b.ttl": 45_000, "c.ttl": 0, "d.ttl": 19_999, "e.ttl": 2}
    files = {path: f"<{path}> :p 1 ." * size for path, size in sizes.items()}
    statements_df = document_statements(
        create_documents_df(spark, files).coalesce(1), columns=["subject"]
    )
    assert row_multiset(statements_df.select("path", "subject")) == {
        (p, p): n for p, n in sizes.items() if n
    }


def test_read_options_reject_unknown_file_type():
    with pytest.raises(FileTypeError, match="Unknown file_type override"):
        ReadOptions(file_type="jsonld")


@pytest.mark.parametrize(
    ("job", "endings", "expand"),
    [
        (jobs.scan_turtle, (".ttl", ".turtle"), False),
        (jobs.scan_trig, (".trig",), False),
        (jobs.scan_expand_prefixes, (".ttl", ".turtle", ".trig"), True),
    ],
)
def test_crawl_statements_match_reference_parser(spark, data_dir, job, endings, expand):
    parsed = parse_with_reference(data_dir, endings, expand=expand).items()
    expected = [
        (path, *row[:6])
        for path, rows in parsed
        if isinstance(rows, list)
        for row in rows
    ]
    assert expected and row_multiset(job(spark, data_dir)) == row_multiset(expected)


def test_crawl_error_lines_match_reference_parser(spark, data_dir):
    parsed = parse_with_reference(data_dir, (".ttl", ".turtle", ".trig")).items()
    expected = [
        (path, "Invalid syntax", line) for path, line in parsed if isinstance(line, int)
    ]
    rejected_df = jobs.scan_strict_documents(spark, data_dir)
    assert expected and row_multiset(
        rejected_df.filter("error <> 'XML parsing error'")
    ) == row_multiset(expected)


def test_turtle_file_type_override_matches_reference_parser(spark, data_dir):
    expected = [
        (path, True, len(rows)) if isinstance(rows, list) else (path, False, None)
        for path, rows in parse_with_reference(data_dir, ("",), graphs=False).items()
    ]
    assert row_multiset(jobs.scan_file_type(spark, data_dir)) == row_multiset(expected)


def test_lenient_crawl_reads_are_supersets_of_strict_reads(spark, data_dir):
    strict_rows = row_multiset(jobs.scan_turtle(spark, data_dir)) + row_multiset(
        jobs.scan_trig(spark, data_dir)
    )
    lenient_rows = row_multiset(jobs.scan_lenient(spark, data_dir))
    recovered_df = jobs.scan_lenient_recovery(spark, data_dir)
    intact_rows = row_multiset(
        recovered_df.filter("skipped = 0").drop("skipped", "first_bad_line")
    )
    assert strict_rows < intact_rows
    assert intact_rows + row_multiset(jobs.scan_rdfxml(spark, data_dir)) < lenient_rows
    assert recovered_df.filter("skipped > 0 AND subject IS NOT NULL").count() > 0


def test_crawl_rdfxml_matches_reference_parser(spark, data_dir):
    expected = xml_statements(data_dir)
    assert expected and row_multiset(jobs.scan_rdfxml(spark, data_dir)) == row_multiset(
        expected
    )


def test_lenient_crawl_matches_reference_parsers(spark, data_dir):
    parsed = parse_with_reference(
        data_dir, (".ttl", ".turtle", ".trig"), spaces=True
    ).items()
    expected = [
        (path, *row[:6])
        for path, rows in parsed
        if isinstance(rows, list)
        for row in rows
    ]
    query = f"""
        WITH raw_lines AS (
            SELECT path,
                   if(path ILIKE '%.nt' OR path ILIKE '%.ntriples', 'ntriples', 'nquads') syntax,
                   unnest(string_split(content, chr(10))) AS line
            FROM rdf_files WHERE regexp_matches(path, '(?i)[.](nt|ntriples|nq|nquads)$'))
        SELECT path, {", ".join(STATEMENT_COLUMNS)} FROM ({load_equivalent_sql("parsed_lines")})
        WHERE verdict IN ('statement', 'space_in_iri')"""
    expected = (
        row_multiset(expected + xml_statements(data_dir)) + run_sql(data_dir, query)[1]
    )
    assert row_multiset(jobs.scan_lenient(spark, data_dir)) == expected


def test_declarations_are_listed_in_order_for_valid_documents(spark):
    valid_text = '@prefix P: <x:\\u0041> . BASE <u/> :s :p "@prefix no: <x> ." . prefix : <y> # BASE <z>'
    files = {
        "a.TRIG": valid_text,
        "b.ttl": valid_text + "\n?",
        "c.nt": valid_text,
        "d.ttl": None,
    }
    assert row_multiset(
        document_declarations(create_documents_df(spark, files))
    ) == row_multiset(
        [
            ("a.TRIG", 1, "prefix", "P", "x:A"),
            ("a.TRIG", 2, "base", None, "u/"),
            ("a.TRIG", 3, "prefix", "", "y"),
        ]
    )


@pytest.mark.parametrize("whole_bytes", [0, 2**20])
def test_declarations_match_for_split_and_unsplit_documents(spark, whole_bytes):
    decoy_text = """:s :p '''a . \nBASE <no> }''', """
    decoy_text += """("x" @base <no> :a.base <no> _:base <no>), :a\\. ."""
    files = {
        "a.ttl": f"\ufeffBASE <a#> {decoy_text} # . BASE <no>\n:s :p 1.PREFIX # <no>\n é: <é>",
        "b.trig": "@base <b> . :g { :s :p 1 . :s :p 2 . :s :p 3 } @prefix:<c>.",
        "open.trig": "BASE <x> { :s :p 1 . :s :p 2 .",
        "unopened.trig": "BASE <x> :s :p 1 . :s :p 2 }",
        "inside.trig": "{ :s :p 1 . BASE <x> :s :p 2 . }",
        "block.ttl": "BASE <x> { :s :p 1 . }",
        "late.ttl": "BASE <x> :s :p 1 . :s :p 2 . :s :p",
    }
    duplicated_df = create_documents_df(spark, files).union(
        create_documents_df(spark, files)
    )
    expected = [("a.ttl", 1, "base", None, "a#"), ("a.ttl", 2, "prefix", "é", "é")]
    expected += [("b.trig", 1, "base", None, "b"), ("b.trig", 2, "prefix", "", "c")]
    assert row_multiset(
        document_declarations(duplicated_df, whole_bytes, piece_statements=1)
    ) == row_multiset(expected * 2)


def test_declaration_scan_repartitions_splits_of_large_document(spark):
    text = "".join(
        f"@prefix p{n}: <x:{n}> .\n" + ":s :p 'a . b' .\n" * 700 for n in range(100)
    )
    declarations_df = document_declarations(create_documents_df(spark, {"a.ttl": text}))
    assert "REPARTITION_BY_NUM" in physical_plan(declarations_df)
    assert row_multiset(declarations_df) == row_multiset(
        [("a.ttl", n + 1, "prefix", f"p{n}", f"x:{n}") for n in range(100)]
    )


def test_declarations_use_single_scan_without_join(spark, data_dir):
    plan = physical_plan(jobs.scan_prefix_declarations(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_projection_matches_select_on_full_read(spark, data_dir):
    crawl_df = document_statements(
        spark.read.parquet(f"{data_dir}/rdf_files.parquet"), EXPAND_PREFIX_OPTIONS
    )
    content_by_path = defaultdict(str)
    for line in read_table_rows(data_dir, "dump_lines"):
        content_by_path[line["path"]] += line["line"] + "\n"
    dumps_df = document_statements(
        create_documents_df(spark, content_by_path), ReadOptions(strict_parsing=False)
    )
    expected = [
        row_multiset(df.select("object_lang", "predicate"))
        for df in (crawl_df, dumps_df)
    ]
    assert (
        row_multiset(jobs.scan_projection(spark, data_dir)) == expected[0] + expected[1]
    )


def test_diff_versions_compares_statement_sets_across_syntaxes(spark):
    fetches = [
        (1, "o", 1, "a.ttl", '@prefix x: <x:> . x:s x:p "v"@en, 1, 1, [] .'),
        (2, "o", 3, "b.nq", '<x:s> <x:p> "v"@EN <x:g> .\n<x:s> <x:p> "1" .'),
        (3, "o", 2, "c.ttl", "unreadable"),
        (4, "o", 3, "d.ttl", ""),
        (5, "o", 4, "e.ttl", ""),
        (6, "alone", 1, "f.ttl", ":s :p 1 ."),
        (7, None, 1, "g.ttl", ":s :p 1 ."),
        (8, None, 2, "h.ttl", ":s :p 1 ."),
    ]
    rows = [
        (file_id, origin, datetime(2025, 1, day), *file)
        for file_id, origin, day, *file in fetches
    ]
    schema = "file_id long, origin string, fetched_at timestamp_ntz, path string, content string"
    assert row_multiset(
        diff_versions(spark.createDataFrame(rows, schema))
    ) == row_multiset([(2, 1, 1, 1, 1), (4, 2, 0, 0, 2), (5, 4, 0, 0, 0)])
