"""Reading files, from Python and from SQL. All malformed files here are made up for the tests."""

import bz2
import gzip

import pytest

from tests.support import EX, row_multiset, physical_plan, settings, write_files
from tripleframe import rdf_sql, read_triples
from tripleframe.errors import FileTypeError, NoFilesError
from tripleframe.model import EXTENDED_COLUMNS, STATEMENT_COLUMNS
from tripleframe.sources.files import RdfFiles
from tripleframe.sources.listing import list_files
from tripleframe.vocabulary import RDF, RDF_TYPE, XSD

NTRIPLES = f"""# a harbour
<{EX}tern> <{RDF_TYPE}> <{EX}Boat> .
<{EX}tern> <{EX}masts> "2"^^<{XSD}integer> .
<{EX}tern> <{EX}skipper> _:ide .
_:ide <{EX}name> "Ide \\U000026F5"@nl .
"""
TURTLE = f"""@prefix e: <{EX}> .
e:tern a e:Boat ; e:masts 2 ;
    e:skipper _:ide .
_:ide e:name "Ide ⛵"@nl .
"""
RDFXML = f"""<e:Boat xmlns:e="{EX}" xmlns:rdf="{RDF}" rdf:about="{EX}tern">
  <e:masts rdf:datatype="{XSD}integer">2</e:masts>
  <e:skipper rdf:nodeID="ide" xml:lang="nl" e:name="Ide ⛵"/>
</e:Boat>"""
SAMPLE_FILES = {
    "a.nt": NTRIPLES,
    "a.nq": NTRIPLES,
    "a.ttl": TURTLE,
    "a.trig": TURTLE,
    "a.rdf": RDFXML,
}
STATEMENTS = [
    (None, EX + "tern", RDF_TYPE, EX + "Boat", None, None),
    (None, EX + "tern", EX + "masts", "2", XSD + "integer", None),
    (None, EX + "tern", EX + "skipper", "ide", None, None),
    (None, "ide", EX + "name", "Ide ⛵", None, "nl"),
]


@pytest.fixture
def harbour(tmp_path):
    return write_files(tmp_path, SAMPLE_FILES)


@pytest.mark.parametrize("name", SAMPLE_FILES)
def test_all_formats_return_same_statements(spark, harbour, name):
    df = read_triples(spark, f"{harbour}/{name}", prefix_expansion=True)
    assert df.columns == list(STATEMENT_COLUMNS)
    assert row_multiset(df) == row_multiset(STATEMENTS)


def test_glob_reads_mixed_formats_and_keeps_duplicates(spark, harbour):
    assert row_multiset(
        read_triples(spark, f"{harbour}/a.*", prefix_expansion=True)
    ) == row_multiset(STATEMENTS * 5)


def test_prefixes_are_not_expanded_by_default(spark, harbour):
    assert (
        read_triples(spark, f"{harbour}/a.ttl").filter("predicate = 'e:name'").count()
        == 1
    )


def test_columns_are_returned_in_requested_order(spark, harbour):
    df = read_triples(spark, harbour, columns=["object_lang", "object_kind"])
    expected = [("nl", "literal"), (None, "literal"), (None, "iri"), (None, "bnode")]
    assert row_multiset(df) == row_multiset(expected * 5)


def test_reads_special_paths_encodings_and_compressed_files_with_source(
    spark, tmp_path
):
    files = {
        "x=1/with space+%41.v2.NT": NTRIPLES,
        "x=1/deep/[é].xml": RDFXML,
        "b.nq.bz2": bz2.compress(NTRIPLES.encode()),
        "c.ttl.gz": gzip.compress(TURTLE.encode()),
        "d.nt": "\ufeff" + NTRIPLES.replace("\n", "\r\n"),
        "e.rdf": ('<?xml version="1.0" encoding="UTF-16"?>' + RDFXML).encode("utf-16"),
    }
    df = read_triples(spark, write_files(tmp_path, files), extended=True)
    assert df.columns == list(EXTENDED_COLUMNS)
    assert row_multiset(df.select("source")) == {
        (f"file:{tmp_path}/{name}",): 4 for name in files
    }


@pytest.mark.parametrize("file_type", ["ttl", "TURTLE", "trig"])
def test_file_type_overrides_any_extension(spark, tmp_path, file_type):
    input_dir = write_files(tmp_path, {"a.foo": TURTLE, "b.rdf": NTRIPLES})
    assert read_triples(spark, f"{input_dir}/*", file_type=file_type).count() == 8


def test_invalid_path_or_file_type_raises_before_reading(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.foo": TURTLE, "bare/_SUCCESS": ""})
    for unmatched_pattern in ("absent.nt", "*.nt", "bare"):
        with pytest.raises(NoFilesError, match="No files found matching"):
            read_triples(spark, f"{input_dir}/{unmatched_pattern}")
    with pytest.raises(FileTypeError, match="Cannot determine file type"):
        read_triples(spark, f"{input_dir}/a.foo")
    with pytest.raises(FileTypeError, match="Unknown file_type override"):
        read_triples(spark, f"{input_dir}/a.foo", file_type="foo")


@pytest.mark.parametrize(
    ("name", "content", "file_type", "message"),
    [
        (
            "a.nt",
            NTRIPLES.replace("masts>", "masts"),
            None,
            "Invalid syntax .* at line 3",
        ),
        (
            "a.nq",
            NTRIPLES.replace("_:ide .", "_:ide"),
            None,
            "Invalid syntax .* at line 4",
        ),
        ("a.nt", NTRIPLES.encode().replace(b"Ide", b"\xff"), None, "Invalid syntax"),
        (
            "a.ttl",
            TURTLE.replace("_:ide .", "_:ide"),
            None,
            "Invalid syntax in .*a.ttl at line 4",
        ),
        (
            "a.ttl",
            TURTLE.encode().replace(b"Ide", b"\xff"),
            None,
            "Invalid syntax .* at line 4",
        ),
        ("a.ttl", TURTLE, "nt", "Invalid syntax"),
        ("a.ttl", TURTLE, "rdf", "XML parsing error"),
        ("a.xml", "", None, "XML parsing error"),
    ],
)
def test_count_fails_on_malformed_file(
    spark, tmp_path, name, content, file_type, message
):
    with pytest.raises(Exception, match=message):
        read_triples(
            spark, write_files(tmp_path, {name: content}), file_type=file_type
        ).count()


def test_lenient_read_keeps_iris_with_spaces_and_skips_other_errors(spark, tmp_path):
    malformed_text = (
        NTRIPLES.replace("masts>", "two masts>")
        + "<x:s> <x:open .\n<x:s> <x:p> <x:o> .\n"
    )
    input_dir = write_files(
        tmp_path, dict.fromkeys(["a.nt", "a.nq", "a.ttl", "a.trig"], malformed_text)
    )
    predicates = row_multiset(
        read_triples(spark, input_dir, strict_parsing=False, columns=["predicate"])
    )
    assert predicates.total() == 20 and predicates[(EX + "two masts",)] == 4


def test_lenient_read_fails_on_malformed_xml(spark, tmp_path):
    with pytest.raises(Exception, match="XML parsing error"):
        read_triples(
            spark, write_files(tmp_path, {"a.rdf": "<a>"}), strict_parsing=False
        ).count()


def test_single_dump_is_partitioned_and_parsed_in_jvm(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.nt": NTRIPLES * 500})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_triples(spark, input_dir)
        assert df.rdd.getNumPartitions() > 10
        assert row_multiset(df) == row_multiset(STATEMENTS * 500)
    plan = physical_plan(read_triples(spark, input_dir).filter("object_lang = 'nl'"))
    post_scan_plan = plan[: plan.index("MapPartitions")]
    assert post_scan_plan.count("regexp_replace") == 1
    assert (
        "Exchange" not in post_scan_plan
        and "Python" not in plan
        and "Arrow" not in plan
    )


def test_line_numbers_are_preserved_across_files_and_splits(spark, tmp_path):
    lines = ["#" * (n * n % 150) for n in range(60)] + ["#" * 900, "", "junk"]
    text = "\n".join(lines)
    files = {"a.nt": text, "b.nq": text + "\n", "c.nt.gz": gzip.compress(text.encode())}
    input_dir = write_files(tmp_path, files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        lines_df = RdfFiles.matching(spark, input_dir, decompress=True).lines()
        assert row_multiset(lines_df.select("line_no", "line")) == row_multiset(
            [*enumerate(lines, 1)] * 3
        )
        with pytest.raises(Exception, match="Invalid syntax in .* at line 63: junk"):
            read_triples(spark, f"{input_dir}/*.n?").count()


def test_strict_read_without_count_ahead_scans_dump_once(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.nt": NTRIPLES * 500})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        plans = (
            physical_plan(read_triples(spark, input_dir, count_ahead=enabled))
            for enabled in (False, True)
        )
        assert [plan.count("MapPartitions") for plan in plans] == [1, 2]
        lines_df = RdfFiles.matching(spark, input_dir).lines(numbered=False)
        assert lines_df.count() == 2500
        assert 0 < lines_df.filter("line_no IS NOT NULL").count() < 50


@pytest.mark.parametrize(
    "bad",
    [b"<x:s> <x:p> <x:o> <x:g> .", b"<x:a b> <x:p> <x:o> .", b'<x:s> <x:p> "\xff" .'],
)
def test_error_in_later_split_reports_file_line_number(spark, tmp_path, bad):
    valid_content = NTRIPLES.encode() * 300
    input_dir = write_files(
        tmp_path,
        {"a.nt": valid_content + bad + b"\n" + valid_content, "b.nt": valid_content},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        with pytest.raises(
            Exception, match="Invalid syntax in .*a.nt at line 1501: <x:"
        ):
            read_triples(spark, input_dir).count()


def test_reads_hidden_files_and_skips_only_metadata_files(spark, tmp_path):
    data_paths = [
        "_a.nt",
        ".well-known/void.ttl",
        "_drafts/x/.b.nq",
        "c/ok.ttl",
        "_temporary/0/a.nt",
    ]
    metadata_files = {"_SUCCESS": "", "c/.ok.ttl.crc": NTRIPLES}
    input_dir = write_files(
        tmp_path, dict.fromkeys(data_paths, NTRIPLES) | metadata_files
    )
    sources_df = read_triples(spark, f"{input_dir}/*", columns=["source"])
    assert row_multiset(sources_df) == {
        (f"file:{input_dir}/{name}",): 4 for name in data_paths
    }


def test_multi_pass_listing_supports_hadoop_globs(spark, tmp_path):
    names = [
        f"{top_dir}/{n}/{file_name}"
        for top_dir in "abc"
        for n in range(3)
        for file_name in ("x*", "xy")
    ]
    input_dir = write_files(tmp_path, dict.fromkeys(names, ""))
    listing_df = list_files(
        spark, input_dir + r"/{a,[ab]}/[^0]/x\*", entries_per_task=1
    )
    assert row_multiset(listing_df) == row_multiset(
        (f"file:{input_dir}/{top_dir}/{n}/x*", 0) for top_dir in "ab" for n in (1, 2)
    )


def test_sql_calls_accept_reader_options(spark, harbour):
    query = f"""
        -- read_triples('in a comment') and {{braces}} are left alone
        SELECT a.object, 'read_triples(''in a string'') {{}}' AS note
        FROM read_triples('{harbour}/a.nt') a
        JOIN READ_TRIPLES('{harbour}/a.trig', prefix_expansion => TRUE, file_type = 'ttl') b
            USING (subject, predicate)
        WHERE a.object_lang = 'nl'"""
    assert row_multiset(rdf_sql(spark, query)) == row_multiset(
        [("Ide ⛵", "read_triples('in a string') {}")]
    )
    assert rdf_sql(spark, f"FROM read_triples('{harbour}/*.nq')").columns == list(
        STATEMENT_COLUMNS
    )


def test_sql_calls_are_validated_and_strict_by_default(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.nt": "<x:a b> <x:p> <x:o> ."})
    assert (
        rdf_sql(
            spark, f"FROM read_triples('{input_dir}', strict_parsing = false)"
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="Invalid syntax"):
        rdf_sql(spark, f"SELECT count(*) FROM read_triples('{input_dir}')").collect()
    with pytest.raises(NoFilesError, match="No files found matching"):
        rdf_sql(spark, f"FROM read_triples('{input_dir}/*.nq')")
    with pytest.raises(ValueError, match="no option strict"):
        rdf_sql(spark, f"FROM read_triples('{input_dir}', strict = false)")
