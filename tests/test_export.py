"""The export entry point. The faulty mappings here are made up for the tests."""

import gzip

import pytest

from tests.support import MAPPING_PREFIXES, EX, row_multiset, write_files
from tripleframe import export_triples, parse_mapping, read_triples
from tripleframe.errors import ExportError
from tripleframe.mapping.changes import export_changeset
from tripleframe.mapping.export import (
    MappingFile,
    current_output,
    preflight,
    run_requests,
)
from tripleframe.mapping.writable import require_readable
from tripleframe.plans.exports.jobs import export_job_report, export_mapped

MAPPING_BODY = """rr:subjectMap [ rr:template "x:{ID}"; rr:graph :g ];
    rr:predicateObjectMap [ rr:predicate :name; rr:objectMap [ rr:column "NAME" ] ]."""
MAPPING_WITHOUT_TABLE = f"{MAPPING_PREFIXES} <#M> {MAPPING_BODY}"
FULL_MAPPING = (
    f'{MAPPING_PREFIXES} <#M> rr:logicalTable [ rr:tableName "boats" ]; {MAPPING_BODY}'
)
MAPPING_WITH_MISSING_PARENT = FULL_MAPPING.replace(
    'rr:column "NAME"', "rr:parentTriplesMap <#Lost>"
)
QUERY = "SELECT 1 AS id, 'Tern' AS name"
REQUEST_SCHEMA = (
    "job_name string, source_query string, mapping_path string, mapping_text string,"
    " rdf_format string, ignore_non_fatal_errors boolean"
)

REJECTION_CASES = [
    (None, None, "bad", True, "no_mapping", "requires a 'mapping' option"),
    ("m.ttl", None, "bad", True, "mapping_not_found", "mapping file not found"),
    (
        "m.ttl",
        MAPPING_WITHOUT_TABLE + '"',
        "bad",
        False,
        "parse_error",
        "mapping parse error",
    ),
    (
        "m.ttl",
        MAPPING_WITH_MISSING_PARENT,
        None,
        False,
        "parse_error",
        "mapping parse error",
    ),
    (
        "m.ttl",
        FULL_MAPPING.replace("rr:tableName", ":sheet"),
        None,
        False,
        "parse_error",
        "parse error",
    ),
    ("m.ttl", MAPPING_WITHOUT_TABLE + '"', "bad", True, "not_valid", "not valid"),
    ("m.ttl", MAPPING_WITH_MISSING_PARENT, None, True, "not_valid", "not valid"),
    ("m.ttl", "", None, False, "not_valid", "not valid"),
    ("m.ttl", FULL_MAPPING, "trig", True, "unknown_format", "Unknown rdf_format"),
]


@pytest.mark.parametrize(
    ("rdf_format", "graph"), [(None, None), ("TTL", None), ("nq", EX + "g")]
)
def test_mapping_mode_determines_export_source(spark, tmp_path, rdf_format, graph):
    spark.sql("SELECT 2 AS id, 'Skua' AS name").createOrReplaceTempView("boats")
    folder = write_files(
        tmp_path, {"free.ttl": MAPPING_WITHOUT_TABLE, "full.ttl": FULL_MAPPING}
    )
    target = f"{folder}/out.ttl"
    for name, expected_row in (("free", ("x:1", "Tern")), ("full", ("x:2", "Skua"))):
        mapping_path = f"{folder}/{name}.ttl"
        result = export_triples(
            spark, QUERY, target, mapping_path, rdf_format, mode="overwrite"
        )
        output_df = read_triples(spark, target, file_type=rdf_format or "nt")
        assert row_multiset(
            output_df.select("graph", "subject", "object")
        ) == row_multiset([(graph, *expected_row)])
        assert (result.mapping.mode == "full") == (name == "full")


@pytest.mark.parametrize(
    ("path", "text", "rdf_format", "ignoring", "outcome", "phrase"), REJECTION_CASES
)
def test_rejected_export_reads_and_writes_nothing(
    spark, tmp_path, path, text, rdf_format, ignoring, outcome, phrase
):
    target = tmp_path / "out"
    mapping = MappingFile(path, text)
    with pytest.raises(ExportError, match=phrase) as exc_info:
        export_triples(spark, "no query", str(target), mapping, rdf_format, ignoring)
    assert exc_info.value.outcome == outcome and not target.exists()


@pytest.mark.parametrize(
    ("object_map", "expected"),
    [
        ('rr:column "NAME"; rr:termType rr:IRI', ("x:a b", None)),
        ('rr:template "x:{NAME}"', ("x:x%3Aa%20b", None)),
        ('rr:template "x:<{ID}>"', ("x:<1>", None)),
        ('rr:column "ID"; rr:datatype <x:\\u0020>', ("1", "x: ")),
    ],
)
def test_export_round_trips_illegal_iri_characters(
    spark, tmp_path, object_map, expected
):
    mapping = MappingFile(
        "m.ttl", MAPPING_WITHOUT_TABLE.replace('rr:column "NAME"', object_map)
    )
    export_triples(
        spark, "SELECT 1 AS id, 'x:a b' AS name", f"{tmp_path}/out.nt", mapping
    )
    output_df = read_triples(
        spark, f"{tmp_path}/out.nt", columns=["object", "object_datatype"]
    )
    assert row_multiset(output_df) == row_multiset([expected])


def test_export_requires_existing_mapping_path(spark, tmp_path):
    with pytest.raises(ExportError, match="requires a 'mapping' option"):
        export_triples(spark, QUERY, f"{tmp_path}/out")
    with pytest.raises(ExportError, match="mapping file not found"):
        export_triples(spark, QUERY, f"{tmp_path}/out", f"{tmp_path}/absent.ttl")


def test_preflight_outcomes_match_export_triples(spark):
    rows = [(str(index), "", *case[:4]) for index, case in enumerate(REJECTION_CASES)]
    rows += [
        ("free", "", "m", MAPPING_WITHOUT_TABLE, None, None),
        ("full", "", "m", FULL_MAPPING, "NQ", False),
    ]
    expected = [
        (str(index), case[4], None) for index, case in enumerate(REJECTION_CASES)
    ]
    expected += [("free", "inside_out", "ntriples"), ("full", "full", "nquads")]
    assert row_multiset(
        preflight(spark.createDataFrame(rows, REQUEST_SCHEMA))
    ) == row_multiset(expected)


def test_failed_requests_do_not_abort_remaining_requests(spark, tmp_path):
    relative_iri_mapping = MAPPING_WITHOUT_TABLE.replace(
        '"NAME"', '"NAME"; rr:termType rr:IRI'
    )
    invalid_language_mapping = MAPPING_WITHOUT_TABLE.replace(
        '"NAME"', '"NAME"; rr:language "e n"'
    )
    rows = [
        ("refused", QUERY, "m", MAPPING_WITH_MISSING_PARENT, None, None),
        ("no table", "", "m", FULL_MAPPING.replace("boats", "absent"), None, None),
        (
            "fails late",
            "SELECT id, 1 / id AS name FROM range(2)",
            "m",
            MAPPING_WITHOUT_TABLE,
            None,
            None,
        ),
        ("relative", QUERY, "m", relative_iri_mapping, None, None),
        ("bad tag", QUERY, "m", invalid_language_mapping, None, None),
        ("../odd name*", QUERY, "m", MAPPING_WITHOUT_TABLE, "ttl", None),
    ]
    results = run_requests(spark.createDataFrame(rows, REQUEST_SCHEMA), str(tmp_path))
    outcomes = [result.outcome for result in results]
    assert outcomes == [
        "not_valid",
        *["query_error"] * 2,
        *["data_error"] * 2,
        "inside_out",
    ]
    assert read_triples(spark, results[-1].folder, file_type="ttl").count() == 1


def test_only_fully_readable_output_is_committed(spark, tmp_path):
    invalid_utf8_query = "SELECT 1 AS id, string(X'FF') AS name"
    rows = [
        (
            "literal graph",
            QUERY,
            "m",
            MAPPING_WITHOUT_TABLE.replace(":g ", '"staff"'),
            "nq",
            None,
        ),
        (
            "blank graph",
            QUERY,
            "m",
            MAPPING_WITHOUT_TABLE.replace(":g ", "[]"),
            "nq",
            None,
        ),
        ("bad bytes", invalid_utf8_query, "m", MAPPING_WITHOUT_TABLE, "nt", None),
        (
            "bad bytes in Turtle",
            invalid_utf8_query,
            "m",
            MAPPING_WITHOUT_TABLE,
            "ttl",
            None,
        ),
        ("no rows", f"{QUERY} WHERE false", "m", MAPPING_WITHOUT_TABLE, "nq", None),
        ("sound", QUERY, "m", MAPPING_WITHOUT_TABLE, "nq", None),
    ]
    results = run_requests(spark.createDataFrame(rows, REQUEST_SCHEMA), str(tmp_path))
    expected = [*[("data_error", None)] * 4, ("inside_out", 0), ("inside_out", 1)]
    assert [(result.outcome, result.statements) for result in results] == expected
    folders = [current_output(spark, str(tmp_path), row[0]) for row in rows]
    assert folders == [result.folder for result in results]
    assert set(map(str, tmp_path.glob("*/data/*"))) == set(folders[-2:])


def test_require_readable_raises_on_statement_count_mismatch(spark, tmp_path):
    folder = write_files(tmp_path, {"part-0.txt": "<x:s> <x:p> <x:o> .\n"})
    require_readable(spark, folder, "ntriples", 1)
    with pytest.raises(ExportError, match="holds 1 of 2 statements"):
        require_readable(spark, folder, "ntriples", 2)


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    for query in (QUERY, QUERY.replace("Tern", "Skua"), "no query"):
        request = ("job", query, "m", MAPPING_WITHOUT_TABLE, None, None)
        run_requests(spark.createDataFrame([request], REQUEST_SCHEMA), str(tmp_path))
    output_df = read_triples(
        spark, current_output(spark, str(tmp_path), "job"), file_type="nt"
    )
    assert row_multiset(output_df.select("object")) == row_multiset([("Skua",)])


def test_changeset_retains_statement_still_produced_by_unchanged_row(spark, tmp_path):
    snapshot_df = spark.createDataFrame(
        [(1, "a", "kept"), (2, "a", "kept"), (3, "b", "kept")],
        "id int, name string, note string",
    )
    change_rows = [
        (1, 1, "delete", None, 1),
        (3, 3, "upsert", "late", 1),
        (2, 3, "upsert", "c", 2),
    ]
    change_rows += [
        (4, 4, "upsert", None, 1),
        (5, 2, "DELETE", None, 9),
        (6, 9, "delete", None, 1),
    ]
    changes_df = spark.createDataFrame(
        change_rows * 2, "change_id int, id int, op string, name string, changed_at int"
    )
    name_keyed_mapping = parse_mapping(MAPPING_WITHOUT_TABLE.replace("{ID}", "{NAME}"))
    changeset = export_changeset(
        snapshot_df, changes_df, "id", name_keyed_mapping, str(tmp_path)
    )
    assert row_multiset(changeset.table) == row_multiset(
        [(2, "a", "kept"), (3, "c", "kept"), (4, None, None)]
    )
    assert row_multiset(
        read_triples(spark, changeset.added, columns=["object"])
    ) == row_multiset([("c",)])
    assert row_multiset(
        read_triples(spark, changeset.removed, columns=["object"])
    ) == row_multiset([("b",)])


def test_gzip_export_preserves_lines_and_reduces_size(spark, tmp_path):
    source_df = spark.range(0, 600_000, 1, 1).selectExpr("id", "'Tern' AS name")
    target = tmp_path / "out.nt"
    export_triples(
        spark,
        source_df,
        str(target),
        MappingFile("m.ttl", MAPPING_WITHOUT_TABLE),
        compression="gzip",
    )
    compressed_parts = [path.read_bytes() for path in sorted(target.glob("part-*.gz"))]
    expected = "".join(
        f'<x:{n}> <{EX}name> "Tern" .\n' for n in range(600_000)
    ).encode()
    assert (
        len(compressed_parts) == 2
        and sum(map(len, compressed_parts)) < len(expected) / 10
    )
    assert b"".join(map(gzip.decompress, compressed_parts)) == expected
