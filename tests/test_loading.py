"""Batch loads. The broken files and patches here are made up for the tests."""

import gzip
from datetime import datetime

import pytest

from tests.support import (
    EX,
    row_multiset,
    track_spark_jobs,
    quad,
    settings,
    shuffle_write_metrics,
    store,
    write_files,
)
from tripleframe import read_triples
from tripleframe.errors import NoFilesError
from tripleframe.loading.convert import convert_to_nquads
from tripleframe.loading.folders import load_crawl, load_dumps, validate_folder
from tripleframe.loading.incremental import OriginTable, ResumableLoader
from tripleframe.loading.merge import merge_statements
from tripleframe.loading.patches import apply_patches

LINE = "<x:s> <x:p> <x:o> .\n"
FETCH_SCHEMA = (
    "file_id long, origin string, fetched_at timestamp_ntz, path string, content string"
)


def create_fetches_df(spark, *files):
    rows = [
        (file_id, origin, datetime(2025, 1, day), f"{file_id}.ttl", text)
        for file_id, origin, day, text in files
    ]
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def test_load_dumps_quarantines_malformed_lines(spark, tmp_path):
    files = {
        "p/a.NT": f"{LINE}\n# remark\n{LINE}<x:s> <x:p> <x:o> <x:g> .\n",
        "p/b c.nq": "<x:a b> <x:p> <x:o> <x:g> .\r\njunk",
        "p/notes.txt": "ignored",
        "p/long ending.ntriples": LINE,
        "p/plain.nt.gz": LINE,
    }
    root = write_files(tmp_path / "in", files)
    target = str(tmp_path / "table")
    for _ in range(2):
        statements, quarantine = load_dumps(
            spark, root, "*/*", target, mode="overwrite"
        )
        assert row_multiset(statements.select("source", "subject")) == row_multiset(
            [("p/a.NT", "x:s"), ("p/a.NT", "x:s"), ("p/b c.nq", "x:a b")]
        )
        rejected = [("p/a.NT", 5, "<x:s> <x:p> <x:o> <x:g> ."), ("p/b c.nq", 2, "junk")]
        assert row_multiset(quarantine) == row_multiset(rejected)
    with pytest.raises(NoFilesError, match="No files found matching"):
        load_dumps(spark, root, "q/*", target)


def test_load_crawl_loads_or_quarantines_whole_files(spark, tmp_path):
    files = {
        "a.ttl": "@prefix p: <x:> . p:s p:p [] .",
        "b.nt": LINE,
        "c.xml": '<p:Boat xmlns:p="x:"/>',
        "empty.nq": "",
        "bad.nt": LINE + "junk",
        "bad.trig": LINE + "{",
        "empty.rdf": "",
        "a.dat": LINE,
        "empty": "",
    }
    root = write_files(tmp_path / "in", files)
    statements, quarantine = load_crawl(spark, root, "*", str(tmp_path / "table"))
    assert row_multiset(
        statements.select("source", "subject", "object_kind")
    ) == row_multiset(
        [("a.ttl", "x:s", "bnode"), ("b.nt", "x:s", "iri"), ("c.xml", "genid1", "iri")]
    )
    assert dict(quarantine.select("source", "error").collect()) == {
        "bad.nt": "Invalid syntax",
        "bad.trig": "Invalid syntax",
        "empty.rdf": "XML parsing error",
        "a.dat": "Cannot determine file type",
        "empty": "Cannot determine file type",
    }


def test_validate_folder_reports_hidden_and_corrupt_files_without_failing(
    spark, tmp_path
):
    compressed = gzip.compress(LINE.encode() * 50_000)
    expected = {
        "_a.nt": (LINE, None, None),
        ".well-known/void.ttl": (LINE + "?", "Invalid syntax", 2),
        "b.nq": (LINE * 3 + "<x:a b> <x:p> <x:o> .\njunk", "Invalid syntax", 4),
        "empty.rdf": ("", "XML parsing error", None),
        "page.rdf": ("<html><body><h1>Not Found</h1></body></html>", None, None),
    }
    for extension in ("nt.gz", "ttl.gz"):
        expected[f"sound.{extension}"] = (compressed, None, None)
        expected[f"false.{extension}"] = (LINE, "Cannot read file", None)
        expected[f"cut.{extension}"] = (compressed[:-99], "Cannot read file", None)
    root = write_files(
        tmp_path, {path: content for path, (content, *_) in expected.items()}
    )
    report_df = validate_folder(spark, root, decompress=True)
    assert row_multiset(report_df) == row_multiset(
        (path, *result) for path, (_, *result) in expected.items()
    )
    gzip_errors_df = validate_folder(spark, root, "*.gz").select("error")
    assert row_multiset(gzip_errors_df) == {("Cannot determine file type",): 6}


def test_resumable_loader_ignores_uncommitted_runs_and_skips_processed_files(
    spark, tmp_path
):
    def documents(**files):
        rows = [(f"{name}.nt", text) for name, text in files.items()]
        return spark.createDataFrame(rows, "path string, content string")

    def new_loader():
        return ResumableLoader(spark, str(tmp_path))

    assert new_loader().statements().count() == 0
    new_loader().run(documents(a=LINE, lost=None), run=1)
    next_batch_df = documents(a=LINE * 5, lost=LINE, b=LINE * 2, bad="junk")
    new_loader().write_statements(next_batch_df, run=2)
    assert new_loader().statements().count() == 1
    new_loader().run(next_batch_df, run=3)
    new_loader().run(next_batch_df, run=4)
    assert row_multiset(
        new_loader().verified_manifest().select("path", "status", "statements", "run")
    ) == row_multiset(
        [
            ("a.nt", "loaded", 1, 1),
            ("lost.nt", "missing", 0, 1),
            ("b.nt", "loaded", 2, 3),
            ("bad.nt", "malformed", 0, 3),
        ]
    )


def test_upsert_keeps_latest_valid_version_per_origin(spark, tmp_path):
    table = OriginTable(spark, str(tmp_path))
    first_batch_df = create_fetches_df(
        spark,
        (1, "replaced", 1, ":s :p 1 ."),
        (2, "emptied", 1, ":s :p 2 ."),
        (3, "emptied", 5, ""),
        (4, "kept", 1, ":s :p 4 ."),
    )
    second_batch_df = create_fetches_df(
        spark,
        (5, "replaced", 1, ":s :p 5, 5 ."),
        (6, "emptied", 4, ":s :p 6 ."),
        (7, "kept", 9, "unreadable"),
        (8, None, 9, ":s :p 8 ."),
    )
    expected = row_multiset([("replaced", "5"), ("replaced", "5"), ("kept", "4")])
    for batch_df in (first_batch_df, second_batch_df, first_batch_df):
        table.upsert(batch_df)
    assert row_multiset(table.statements().select("origin", "object")) == expected
    table.compact()
    table.upsert(second_batch_df)
    assert row_multiset(table.statements().select("origin", "object")) == expected


def test_merge_inserts_each_missing_statement_once(spark, tmp_path):
    existing_rows = [quad("s", "p", "o"), quad("s", "p", "o"), quad("_:b", "p", "o")]
    new_rows = [
        quad("s", "p", f'"{EX}o', source="b"),
        quad("s", "p", "o", graph="g", source="b"),
        quad("_:b", "p", "o", source="b"),
        quad("_:b", "p", "o", source="c"),
    ]
    duplicates = [
        quad("s", "p", "o", source="b"),
        quad("s", "p", "o", graph="g", source="c"),
        existing_rows[2],
    ]
    incoming_df = store(spark, new_rows + duplicates).drop("loaded_at")
    merged = merge_statements(
        store(spark, existing_rows), incoming_df, str(tmp_path / "1")
    )
    assert row_multiset(merged.inserted.drop("loaded_at")) == row_multiset(
        row[:-1] for row in new_rows
    )
    assert row_multiset(merged.store.drop("loaded_at")) == row_multiset(
        row[:-1] for row in existing_rows + new_rows
    )
    assert (
        merge_statements(
            merged.store, incoming_df, str(tmp_path / "2")
        ).inserted.count()
        == 0
    )


def test_applies_only_latest_valid_patch_per_statement(spark, tmp_path):
    def format_triple(value):
        return f'<{EX}s>  <{EX}p> "{value}" .'

    change_feed = [
        (1, "D", format_triple("\\u0061"), 2),
        (2, "A", format_triple("a"), 1),
        (3, "A", format_triple("held"), 1),
        (4, "D", format_triple("new"), 1),
        (5, "A", format_triple("new"), 1),
        (6, "D", format_triple("absent"), 1),
        (7, "d", format_triple("held"), 9),
        (8, None, format_triple("held"), 9),
        (9, "D", f'_:b <{EX}p> "a" .', 9),
        (10, "A", f'<{EX}a b> <{EX}p> "a" .', 9),
        (11, "A", None, 9),
    ]
    patches_df = spark.createDataFrame(
        [(*patch, datetime(2025, 1, day)) for *patch, day in change_feed * 2],
        "patch_id long, op string, line string, changed_at timestamp_ntz",
    )
    unchanged_rows = [quad("s", "p", '"held')] * 2 + [
        quad("_:b", "p", '"a'),
        quad("s", "p", '"a', "g"),
    ]
    expected = row_multiset([*unchanged_rows, quad("s", "p", '"new', source="patch")])
    patched = apply_patches(
        store(spark, unchanged_rows + [quad("s", "p", '"a')] * 2),
        patches_df,
        f"{tmp_path}/1",
    )
    assert row_multiset(patched.statements) == expected
    assert {row.patch_id for row in patched.quarantine.collect()} == {7, 8, 9, 10, 11}
    assert (
        row_multiset(
            apply_patches(patched.statements, patches_df, f"{tmp_path}/2").statements
        )
        == expected
    )


def test_conversion_scopes_blank_nodes_per_file_and_quarantines_relative_iris(
    spark, tmp_path
):
    text = f"_:n <{EX}p> [], <relative>, undeclared:name, 'v'^^<type> ."
    documents_df = create_fetches_df(
        spark, (1, "", 1, text), (2, "", 1, text), (3, "", 1, "junk")
    )
    conversion = convert_to_nquads(documents_df, str(tmp_path))
    assert row_multiset(
        read_triples(spark, conversion.dump, columns=["subject", "object"])
    ) == row_multiset([("f1_n", "f1_b1"), ("f2_n", "f2_b1")])
    assert conversion.set_aside.count() == 6
    unreadable_df = conversion.unreadable_files.select("path", "status")
    assert row_multiset(unreadable_df) == row_multiset([("3.ttl", "malformed")])


def test_unpatched_rows_are_not_shuffled_when_patches_exceed_broadcast_threshold(
    spark, tmp_path
):
    rows = [quad(f"s{n}", "p", "o") for n in range(10_000)]
    changes = [(n, "D") for n in range(50)] + [(n, "A") for n in range(9_975, 10_025)]
    patches_df = spark.createDataFrame(
        [
            (n, op, f"<{EX}s{n}> <{EX}p> <{EX}o> .", datetime(2025, 1, 1))
            for n, op in changes
        ],
        "patch_id long, op string, line string, changed_at timestamp_ntz",
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), track_spark_jobs(spark) as jobs:
        patched = apply_patches(store(spark, rows), patches_df, str(tmp_path))
    assert 0 < shuffle_write_metrics(spark, jobs)[0] < 2000
    added_rows = [
        quad(f"s{n}", "p", "o", source="patch") for n in range(10_000, 10_025)
    ]
    assert row_multiset(patched.statements) == row_multiset(rows[50:] + added_rows)
