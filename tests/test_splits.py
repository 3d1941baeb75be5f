"""Dumps read in splits, in the JVM. The damaged lines and files are made up for the tests."""

import bz2
import gzip
import hashlib
import re
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    row_multiset,
    track_spark_jobs,
    physical_plan,
    quad,
    settings,
    store,
    write_files,
)
from tripleframe import naming_lines, read_triples, write_triples
from tripleframe.access import read_line_chunks
from tripleframe.errors import InvalidLineError
from tripleframe.loading.folders import validate_folder
from tripleframe.sources import splits
from tripleframe.sources.files import RdfFiles

LINES = [
    f'<x:{n}> <x:p> "{hashlib.sha1(bytes(n)).hexdigest()}"@en .' for n in range(12_000)
]
TEXT = "".join(f"{line}\n" for line in LINES).encode()
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "100000"}


def test_bzip2_dump_is_split_across_tasks_and_preserves_line_numbers(spark, tmp_path):
    streams = bz2.compress(TEXT[:400_001], 1) + bz2.compress(TEXT[400_001:], 1)
    input_dir = write_files(tmp_path, {"_a.nt.BZ2": streams})
    with settings(spark, SMALL_SPLITS_CONF):
        lines_df = RdfFiles.matching(spark, input_dir, decompress=True).lines()
        rows = lines_df.selectExpr("line_no", "line", "spark_partition_id()").collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(LINES, 1))
    assert len({row[2] for row in rows}) > 1


@pytest.mark.parametrize("codec", [None, "bzip2"])
def test_split_at_any_offset_does_not_drop_or_duplicate_lines(spark, tmp_path, codec):
    segments = [b"a\nbb\n", b"\nc\r\nd", b"d\re", b"\n", b"f\ng"]
    content = b"".join(map(bz2.compress, segments) if codec else segments)
    path = (
        write_files(tmp_path, {(name := "a.bz2" if codec else "a"): content})
        + f"/{name}"
    )
    ranges_expr = f"inline(array(struct(0L start, id end), struct(id start, {len(content)}L end)))"
    splits_df = spark.range(1, len(content)).selectExpr(
        "id", f"'{path}' AS file", ranges_expr
    )
    lines_by_offset = defaultdict(list)
    for chunk in read_line_chunks(splits_df.withColumn("codec", lit(codec))).collect():
        lines_by_offset[chunk.id] += chunk.content
    assert lines_by_offset == dict.fromkeys(
        range(1, len(content)), b"".join(segments).split(b"\n")
    )


def test_reads_supported_compression_codecs(spark, tmp_path):
    files = {
        "a.nt.gz": gzip.compress(TEXT[:99]) + gzip.compress(TEXT[99:]),
        "a.nt.zst": pa.compress(TEXT, "zstd", asbytes=True),
        "a.nt.deflate": zlib.compress(TEXT),
    }
    for codec in ("snappy", "lz4"):
        statements_df = store(spark, [quad("s", "p", "o")])
        write_triples(statements_df, f"{tmp_path}/{codec}.nt", compression=codec)
    assert (
        read_triples(spark, write_files(tmp_path, files)).count() == 3 * len(LINES) + 2
    )


def test_corrupt_compressed_files_are_reported_as_unreadable(spark, tmp_path):
    compressed = bz2.compress(TEXT, 1)
    files = {
        "false.nt.bz2": TEXT,
        "cut.nt.bz2": compressed[:-5000],
        "false.nt.zst": TEXT[:900],
    }
    with settings(spark, SMALL_SPLITS_CONF):
        report_df = validate_folder(
            spark, write_files(tmp_path, files), decompress=True
        )
        assert row_multiset(report_df) == row_multiset(
            (name, "Cannot read file", None) for name in files
        )
        with pytest.raises(Exception, match="Cannot read file .*false.nt.bz2"):
            read_triples(
                spark, f"{tmp_path}/false.nt.bz2", strict_parsing=False
            ).count()


@pytest.mark.parametrize(
    ("name", "pack"), [("a b.nt", bytes), ("a.nt.bz2", bz2.compress)]
)
def test_line_number_is_computed_lazily_on_parse_error(spark, tmp_path, name, pack):
    input_dir = write_files(tmp_path, {name: pack(TEXT * 2 + b"junk: here\n" + TEXT)})
    with settings(spark, SMALL_SPLITS_CONF), pytest.raises(
        InvalidLineError
    ) as exc_info:
        with naming_lines(spark):
            read_triples(spark, input_dir, count_ahead=False).filter(
                "subject = 'x:1'"
            ).count()
    assert (
        str(exc_info.value)
        == f"Invalid syntax in file:{input_dir}/{name} at line 24001: junk: here"
    )


def test_validation_counts_lines_only_in_splits_before_first_error(
    spark, tmp_path, monkeypatch
):
    counted_splits = []
    original_count = splits._counted
    monkeypatch.setattr(
        splits,
        "_counted",
        lambda *args: counted_splits.extend(args[0].collect()) or original_count(*args),
    )
    files = {
        "sound.nt": TEXT,
        "early.nt": b"junk\n" + TEXT,
        "late.nt": (TEXT + b"junk\n") * 2,
    }
    with settings(spark, SMALL_SPLITS_CONF):
        report_df = validate_folder(spark, write_files(tmp_path, files)).select(
            "path", "error_line"
        )
        assert dict(report_df.collect()) == {
            "sound.nt": None,
            "early.nt": 1,
            "late.nt": 12_001,
        }
    assert {split.path for split in counted_splits} == {"late.nt"}
    assert all(
        split.end - split.start <= 12_500 and split.end <= len(TEXT)
        for split in counted_splits
    )


def test_naming_lines_starts_no_jobs_and_propagates_unrelated_errors(spark):
    with track_spark_jobs(spark) as started_jobs, naming_lines(spark):
        pass
    assert not started_jobs
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), naming_lines(spark):
        spark.range(1).selectExpr("1 / id").collect()


def test_single_split_files_skip_line_count_pass(spark, tmp_path):
    input_dir = write_files(tmp_path, {f"{n}.nt": LINES[n] for n in range(5)})
    assert physical_plan(read_triples(spark, input_dir)).count("MapPartitions") == 1


@pytest.mark.parametrize(
    ("use", "built"),
    [
        (lambda df: df, {"graph", "subject", "predicate", "object", "object_datatype"}),
        (lambda df: df.select("object_lang", "predicate"), {"predicate"}),
        (
            lambda df: df.filter("subject = 'x:1'").select("object"),
            {"subject", "object"},
        ),
        (lambda df: df.groupBy().count(), set()),
    ],
)
def test_column_pruning_skips_unused_terms_but_validates_all(
    spark, tmp_path, use, built
):
    input_dir = write_files(tmp_path, {"a.nq": '<x:s> <x:p> "1"^^<x:a b> .'})
    result_df = use(read_triples(spark, input_dir))
    plan = physical_plan(result_df)
    assert plan.count("regexp_extract_all") == len(built)
    assert set(re.findall(r"AS _(graph|subject|predicate|object\w*)#", plan)) <= built
    with pytest.raises(Exception, match="Invalid syntax"):
        result_df.collect()
