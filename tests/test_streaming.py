"""Streaming jobs across restarts. The broken lines and files here are made up for the tests."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import MAPPING_PREFIXES, EX, row_multiset, settings, write_files
from tripleframe.errors import InvalidMappingError
from tripleframe.loading.batches import BatchLog
from tripleframe.storage import names_in
from tripleframe.streaming.dumps import (
    DUMP_LINE_SCHEMA,
    DumpLoader,
    ErrorRateMonitor,
    StatementDeduplicator,
)
from tripleframe.streaming.exports import StreamExport
from tripleframe.streaming.folders import DocumentLoader
from tripleframe.streaming.job import MergeOnReadTable
from tripleframe.streaming.patches import PATCH_SCHEMA, PatchTracker

NOON = datetime(2025, 3, 1, 12)
LONG_AGO = datetime(2024, 1, 1)
DUMP_BATCHES = [
    [
        ("d/p/a.nt", 1, '<x:s> <x:p> "a" .', NOON.replace(minute=59)),
        ("d/p/a.nt", 2, "_:n <x:p> <x:o> .", NOON),
        ("d/p/a.txt", 1, "ignored", NOON),
    ],
    [
        ("d/p/b.nq", 1, '<x:s>\t<x:p> "\\u0061".', NOON),
        ("d/p/b.nq", 2, "junk", NOON),
        ("c.nq", 1, "# late", LONG_AGO),
        ("d/q/e.nq", 1, "_:n <x:p> <x:o> .", LONG_AGO),
    ],
]


def delete_last_commit(job):
    """Delete the last checkpoint commit to simulate a crash just after a batch wrote its output."""
    commits_dir = Path(job.root, "checkpoint", "commits")
    last_commit = max(
        path.name for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / last_commit).unlink()
    (commits_dir / f".{last_commit}.crc").unlink(missing_ok=True)


def run_micro_batches(job, tmp_path, batches, schema):
    landing_dir = str(tmp_path / "landing")
    for batch in batches:
        job.spark.createDataFrame(batch, schema).write.parquet(landing_dir, "append")
        job.catch_up(job.spark.readStream.schema(schema).parquet(landing_dir))
        delete_last_commit(job)
    return job


def test_dump_lines_load_exactly_once(spark, tmp_path):
    job = run_micro_batches(
        DumpLoader(spark, f"{tmp_path}/job"), tmp_path, DUMP_BATCHES, DUMP_LINE_SCHEMA
    )
    statements_df, quarantine_df = job.tables()
    assert row_multiset(
        statements_df.select("source", "line_no", "object")
    ) == row_multiset(
        [
            ("d/p/a.nt", 1, "a"),
            ("d/p/a.nt", 2, "x:o"),
            ("d/p/b.nq", 1, "a"),
            ("d/q/e.nq", 1, "x:o"),
        ]
    )
    assert row_multiset(quarantine_df) == row_multiset([("d/p/b.nq", 2, "junk")])


def test_deduplicates_statements_across_batches(spark, tmp_path):
    job = StatementDeduplicator(spark, f"{tmp_path}/job")
    run_micro_batches(job, tmp_path, DUMP_BATCHES, DUMP_LINE_SCHEMA)
    assert row_multiset(job.statements().select("subject", "scope")) == row_multiset(
        [("x:s", None), ("n", "d/p/a.nt"), ("n", "d/q/e.nq")]
    )
    assert spark.conf.get(next(iter(job.settings)), None) is None


def test_late_lines_are_counted_in_their_event_time_window(spark, tmp_path):
    job = ErrorRateMonitor(spark, f"{tmp_path}/job")
    assert row_multiset(
        run_micro_batches(job, tmp_path, DUMP_BATCHES, DUMP_LINE_SCHEMA).rates()
    ) == row_multiset(
        [
            ("p", NOON, 3, 0, 1, 0.25),
            ("", LONG_AGO, 0, 1, 0, None),
            ("q", LONG_AGO, 1, 0, 0, 0.0),
        ]
    )


def test_late_patch_does_not_overwrite_newer_patch(spark, tmp_path):
    statement_1 = '<x:s> <x:p> "1" .'
    statement_2 = '<x:s> <x:p> "2" .'
    batches = [
        [
            (1, "D", statement_1, NOON),
            (2, "D", statement_2, NOON),
            (3, "X", statement_1, NOON),
        ],
        [
            (4, "A", statement_1, LONG_AGO),
            (5, "A", statement_2, NOON),
            (2, "D", statement_2, NOON),
        ],
    ]
    job = run_micro_batches(
        PatchTracker(spark, f"{tmp_path}/job"), tmp_path, batches, PATCH_SCHEMA
    )
    assert row_multiset(
        job.state().select("object", "present", "patch_id")
    ) == row_multiset([("1", False, 1), ("2", True, 5)])
    assert row_multiset(job.quarantine().select("patch_id", "reason")) == row_multiset(
        [(3, "unknown_op")]
    )


def test_document_loader_ingests_valid_files_and_quarantines_invalid_files(
    spark, tmp_path
):
    job = DocumentLoader(
        spark, f"{tmp_path}/job", f"{tmp_path}/landing", decompress=True
    )
    batches = [
        {
            ".p/a b.ttl": "@prefix p: <x:> . p:s p:p 1, 2 .",
            "p/bad.rdf": "<a>",
            "empty.rdf": "",
        },
        {
            "q/b.TTL": "<x:s> <x:p> 3 .",
            "_c.nt": "<x:s> <x:p> <x:o> .",
            "d.dat": "",
            "e.nt.gz": "?",
        },
    ]
    for batch in batches:
        write_files(tmp_path / "landing", batch)
        job.poll()
        job.catch_up(job.arrivals())
        delete_last_commit(job)
    assert row_multiset(job.totals()) == row_multiset(
        [("turtle", "x:p", 3, 2), ("ntriples", "x:p", 1, 1)]
    )
    source_counts = row_multiset(job.statements().select("source"))
    assert source_counts == {(".p/a b.ttl",): 2, ("q/b.TTL",): 1, ("_c.nt",): 1}
    invalid_files = ["p/bad.rdf", "empty.rdf", "d.dat", "e.nt.gz"]
    assert row_multiset(job.quarantine().select("source")) == row_multiset(
        zip(invalid_files)
    )


def test_batches_per_poll_depend_on_file_count_not_task_count(spark, tmp_path):
    job = DocumentLoader(spark, f"{tmp_path}/job", f"{tmp_path}/landing")
    many_tasks_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_tasks_conf):
        for file_ids in (range(10), range(10, 40), ()):
            write_files(
                tmp_path / "landing",
                {f"{n}.ttl": f"<x:s> <x:p> {n} ." for n in file_ids},
            )
            job.poll()
    job.catch_up(job.arrivals(maxFilesPerTrigger=1))
    assert len(BatchLog(spark, job.root).committed()) == 2
    assert row_multiset(job.totals()) == row_multiset([("turtle", "x:p", 40, 40)])


def test_large_poll_is_split_into_bounded_manifest_files(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {f"{n}.ttl": "" for n in range(30)})
    with patch("tripleframe.streaming.folders._FILES_PER_NOTE", 10):
        DocumentLoader(spark, f"{tmp_path}/job", landing_dir).poll()
    manifests_df = spark.read.parquet(f"{tmp_path}/job/arrivals").select(
        "_metadata.file_name"
    )
    assert list(row_multiset(manifests_df).values()) == [10, 10, 10]


def test_landing_dir_can_be_polled_on_an_interval(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {"a.ttl": "<x:s> <x:p> 1 ."})
    job = DocumentLoader(spark, f"{tmp_path}/job", landing_dir)
    polling_query = job.keep_polling("1 hour")
    while not polling_query.lastProgress:
        polling_query.awaitTermination(1)
    polling_query.stop()
    job.catch_up(job.arrivals())
    assert row_multiset(job.totals()) == row_multiset([("turtle", "x:p", 1, 1)])


@pytest.mark.parametrize("rdf_format", ["nq", "turtle"])
def test_stream_export_emits_duplicates_only_for_duplicate_input_rows(
    spark, tmp_path, rdf_format
):
    mapping = (
        MAPPING_PREFIXES
        + '<#M> rr:subjectMap [ rr:template "x:{ID}"; rr:class :Event ].'
    )
    base_dir = write_files(tmp_path, {"m.ttl": mapping, "empty.ttl": ""})
    with pytest.raises(InvalidMappingError):
        StreamExport(spark, f"{base_dir}/job", f"{base_dir}/empty.ttl")
    job = StreamExport(spark, f"{base_dir}/job", f"{base_dir}/m.ttl", rdf_format)
    run_micro_batches(job, tmp_path, [[(1,), (2,)], [(2,), (None,)]], "id int")
    assert row_multiset(job.statements().select("subject", "object")) == row_multiset(
        (subject, EX + "Event") for subject in ("x:1", "x:2", "x:2")
    )


def test_merge_on_read_table_compacts_batches_into_snapshots(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF("key", "total")

    log = BatchLog(spark, str(tmp_path))
    table = MergeOnReadTable(
        log, "totals", "key string, total long", sum_by_key, max_batches=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.upsert(
            batch_id, lambda batch: spark.sql("SELECT 'k' AS key, 1L AS total")
        )
        assert len(log.current()) <= 2
    assert row_multiset(table.read()) == row_multiset([("k", 5)])


def test_batch_log_lists_table_dir_once_per_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with patch("tripleframe.loading.batches.names_in", wraps=names_in) as listing_spy:
        for batch_id in range(4):
            batch = log.begin(batch_id)
            if batch_id % 2:
                batch.write("rows", spark.range(1))
            log.commit(batch)
            assert (
                log.read("rows", "id long", log.committed()).count()
                == (batch_id + 1) // 2
            )
    assert (
        sum(call.args[1].endswith("/rows") for call in listing_spy.call_args_list) == 4
    )
