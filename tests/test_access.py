"""Tests for listing, reading and writing via Hadoop file systems. Corrupt files are synthetic."""

import gzip
import os
import uuid
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count

from tests.support import (
    MAPPING_PREFIXES,
    row_multiset,
    hadoop_only_mount,
    physical_plan,
    quad,
    store,
    write_files,
)
from tests.test_files import SAMPLE_FILES, NTRIPLES
from tests.test_pieces import FILES
from tripleframe import (
    access,
    list_data_files,
    rdf_sql,
    read_output,
    read_triples,
    register_functions,
    write_triples,
)
from tripleframe.errors import NoFilesError, TripleframeError
from tripleframe.loading.folders import load_crawl, validate_folder
from tripleframe.sources.listing import list_files

EDGE_CASE_PATHS = [
    "_temporary/good.ttl",
    "_started_1/x.nt",
    "_spark_metadata/notes.ttl",
    ".hidden/.a.nq",
    "12:30 é/a:b#c?d%20e.nt",
]


def test_mounted_read_matches_local_read(spark, tmp_path):
    files = SAMPLE_FILES | dict.fromkeys(EDGE_CASE_PATHS, NTRIPLES)
    files |= {f"large/_{name}": text for name, text in FILES.items()}
    files["large/b.trig.gz"] = gzip.compress(FILES["a.trig"].encode())
    folder = write_files(tmp_path / "with space", files)
    local_rows = row_multiset(read_triples(spark, folder))
    with hadoop_only_mount(spark, folder, scratch=tmp_path / "scratch") as mount_uri:
        assert (
            row_multiset(read_triples(spark, mount_uri, piece_bytes=2000)) == local_rows
        )
        assert (
            rdf_sql(spark, f"FROM read_triples('{mount_uri}/_*/*.{{nt,ttl}}')").count()
            == 12
        )
        with pytest.raises(NoFilesError):
            read_triples(spark, f"{mount_uri}/absent/*")


def test_glob_matches_across_mount_points(spark, tmp_path):
    folders = {
        name: write_files(tmp_path / name, {"a.nt": name}) for name in ("east", "north")
    }
    root = access.mount(spark, f"both-{uuid.uuid4().hex}", **folders)
    expected = [(f"{root}/{name}/a.nt", len(name)) for name in folders]
    assert row_multiset(list_files(spark, f"{root}/*/a.nt")) == row_multiset(expected)


def test_sql_function_validates_mappings_on_mount(spark, tmp_path):
    mapping = MAPPING_PREFIXES + '<#M> rr:subjectMap [ rr:template "x:{ID}" ].'
    with hadoop_only_mount(
        spark, write_files(tmp_path, {"_m.ttl": mapping})
    ) as mount_uri:
        register_functions(spark)
        calls = ", ".join(
            f"can_call_inside_out('{mount_uri}/{name}')" for name in ("_m.ttl", "none")
        )
        assert row_multiset(spark.sql(f"SELECT {calls}")) == row_multiset(
            [(True, False)]
        )


def test_validation_and_load_report_every_file(spark, tmp_path):
    unknown_type_files = ["_SUCCESS", ".good.ttl.crc", "a.nt._COPYING_"]
    root = write_files(
        tmp_path / "in", dict.fromkeys(EDGE_CASE_PATHS + unknown_type_files, NTRIPLES)
    )
    os.symlink(tmp_path / "nowhere", f"{root}/dangling.nt")
    errors = dict.fromkeys(unknown_type_files, "Cannot determine file type")
    errors["dangling.nt"] = "Cannot read file"
    with hadoop_only_mount(spark, root) as mount_uri:
        validation_df = validate_folder(spark, mount_uri).select("path", "error")
        assert dict(validation_df.collect()) == dict.fromkeys(EDGE_CASE_PATHS) | errors
    load_result = load_crawl(spark, root, "*", f"{tmp_path}/table")
    assert row_multiset(load_result.statements.select("source")) == {
        (name,): 4 for name in EDGE_CASE_PATHS
    }
    assert dict(load_result.quarantine.select("source", "error").collect()) == errors


def test_listing_reports_reason_for_each_skipped_file(spark, tmp_path):
    skip_reasons = {
        "part-0.nt": (None, None),
        "_SUCCESS": ("marker", "marker"),
        ".part-0.nt.crc": ("checksum", "checksum"),
        "_committed_7": (None, "marker"),
        "_temporary/0/part-1.nt": (None, "uncommitted"),
    }
    folder = write_files(
        tmp_path / "_temporary" / "out", dict.fromkeys(skip_reasons, "")
    )
    for committed_only in (False, True):
        listing_df = list_data_files(spark, folder, committed_only).select(
            "file", "left_out"
        )
        expected = {
            f"file:{folder}/{name}": reasons[committed_only]
            for name, reasons in skip_reasons.items()
        }
        assert dict(listing_df.collect()) == expected


def test_only_read_output_skips_uncommitted_files(spark, tmp_path):
    write_triples(store(spark, [quad("s", "p", "o")]), f"{tmp_path}/out.nt")
    folder = write_files(tmp_path / "out.nt", {"_temporary/0/late.nt": NTRIPLES})
    assert (
        read_output(spark, folder).count(),
        read_triples(spark, folder).count(),
    ) == (1, 5)


def test_flat_folder_listing_streams_through_one_task(spark, tmp_path):
    names = [f"{n}.nt" for n in range(3000)] + [f"sub{n}/a.nt" for n in range(200)]
    folder = write_files(tmp_path, dict.fromkeys(names, ""))
    root_df = spark.range(1).selectExpr(f"'file:{folder}' AS file", "'' AS pattern")
    first_pass_df = access.walk(root_df, names_per_task=1)
    assert first_pass_df.select(count("size"), count("pattern")).first() == (3000, 200)
    assert "Arrow" not in physical_plan(first_pass_df)
    listing_df = list_files(spark, folder, entries_per_task=1)
    assert row_multiset(listing_df) == row_multiset(
        (f"file:{folder}/{name}", 0) for name in names
    )


def test_listing_follows_symlinks_and_skips_named_pipes(spark, tmp_path):
    external_folder = write_files(tmp_path / "elsewhere", {"a.nt": "four"})
    folder = write_files(tmp_path / "in", {"plain.nt": "x"})
    symlinks = {
        "file.nt": f"{external_folder}/a.nt",
        "folder": external_folder,
        "gone.nt": "no",
        "loop": "loop",
    }
    for name, target in symlinks.items():
        os.symlink(target, f"{folder}/{name}")
    os.mkfifo(f"{folder}/pipe.nt")
    sizes = {"plain.nt": 1, "file.nt": 4, "folder/a.nt": 4, "gone.nt": 0, "loop": 0}
    assert row_multiset(list_files(spark, folder)) == row_multiset(
        (f"file:{folder}/{n}", sizes[n]) for n in sizes
    )


def test_chunked_byte_ranges_can_be_read_fully_or_skipped(spark, tmp_path):
    content = os.urandom(2**20)
    file = write_files(tmp_path, {"_a": content}) + "/_a"
    spans = [
        (0, None),
        (5, 5),
        (7, 2**18 + 7),
        (0, 2**20),
        (2**20 - 3, 2**21),
        (2**20, None),
    ]
    ranges_df = spark.createDataFrame(
        [(file, None, *span) for span in spans],
        "file string, codec string, start long, end long",
    )
    chunks = access.read_bytes(ranges_df).toArrow().to_batches()
    assert [r.read() for r in access.RangeReader.all_in(chunks)] == [
        content[a:b] for a, b in spans
    ]
    assert [r.row["start"] for r in access.RangeReader.all_in(chunks)] == [
        a for a, _ in spans
    ]


def test_files_are_written_exactly_once_despite_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    chunks_df = spark.range(0, 12, 1, 2).selectExpr(
        "'x/_' || (id div 3) name", "hex(id) content"
    )
    flaky_df = chunks_df.mapInArrow(fail_first_attempt, chunks_df.schema)
    written = access.write_files(flaky_df, str(tmp_path))
    assert row_multiset(written) == row_multiset(
        (f"file:{tmp_path}/x/_{n}", 3, 3) for n in range(4)
    )
    assert [
        path.read_text() for path in sorted(tmp_path.glob("*/*"))
    ] == "012 345 678 9AB".split()
    assert os.listdir(tmp_path) == ["x"]


def test_file_from_earlier_attempt_is_replaced_without_affecting_others(
    spark, tmp_path
):
    folder = write_files(tmp_path, {"x/2": "from an earlier attempt"})
    chunks_df = spark.range(0, 5, 1, 1).selectExpr(
        "'x/' || id AS name", "hex(id) AS content"
    )
    access.write_files(chunks_df, folder, append=True)
    written = {
        path.name: (path.read_text(), path.stat().st_nlink)
        for path in tmp_path.glob("*/*")
    }
    assert written == {str(n): (str(n), 1) for n in range(5)}


def test_write_rejects_non_empty_folder_and_path_traversal(spark, tmp_path):
    chunks_df = spark.createDataFrame(pa.table({"name": ["../a"], "content": ["new"]}))
    with pytest.raises(TripleframeError, match="not empty"):
        access.write_files(chunks_df, write_files(tmp_path, {"a": "old"}))
    with pytest.raises(Exception, match="lies outside"):
        access.write_files(chunks_df, f"{tmp_path}/new")
    assert (tmp_path / "a").read_text() == "old"


def test_local_write_does_not_spawn_process_per_file(spark, tmp_path):
    jvm_stat_path = Path(spark._jvm.java.io.File("/proc/self/stat").getCanonicalPath())

    def count_child_page_faults() -> int:
        return int(jvm_stat_path.read_text().rpartition(")")[2].split()[8])

    def measure_write_page_faults(num_files: int) -> int:
        faults_before = count_child_page_faults()
        chunks_df = spark.range(0, num_files, 1, 1).selectExpr(
            "'x/' || id AS name", "hex(id) AS content"
        )
        access.write_files(chunks_df, f"{tmp_path}/{num_files}")
        return count_child_page_faults() - faults_before

    assert 3 * measure_write_page_faults(2) >= measure_write_page_faults(300)
    written = {path.name: path.read_text() for path in tmp_path.glob("300/x/*")}
    assert written == {str(n): f"{n:X}" for n in range(300)}
    assert {path.stat().st_mode & 0o777 for path in tmp_path.glob("*/x/*")} == {0o644}


@pytest.mark.parametrize("through_mount", [False, True])
def test_local_write_does_not_spawn_process_per_folder(spark, tmp_path, through_mount):
    jvm_stat_path = Path(spark._jvm.java.io.File("/proc/self/stat").getCanonicalPath())

    def count_child_page_faults() -> int:
        return int(jvm_stat_path.read_text().rpartition(")")[2].split()[8])

    def measure_write_page_faults(root: str, num_files: int) -> int:
        faults_before = count_child_page_faults()
        chunks_df = spark.range(0, num_files, 1, 1).selectExpr(
            "id || '/a:b %/c' name", "hex(id) content"
        )
        access.write_files(chunks_df, f"{root}/{num_files}")
        return count_child_page_faults() - faults_before

    with hadoop_only_mount(spark, str(tmp_path)) as mount_uri:
        root = mount_uri if through_mount else str(tmp_path)
        assert 3 * measure_write_page_faults(root, 2) >= measure_write_page_faults(
            root, 100
        )
    written = {
        path.parts[-3]: path.read_text() for path in tmp_path.glob("100/*/a:b %/c")
    }
    assert written == {str(n): f"{n:X}" for n in range(100)}
    assert {path.stat().st_mode & 0o777 for path in tmp_path.glob("100/**/")} == {0o755}
