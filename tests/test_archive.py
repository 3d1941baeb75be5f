"""The index of an archive. The broken files here are made up for the tests."""

import gzip

import pytest

from tests.support import (
    row_multiset,
    track_spark_jobs,
    hadoop_only_mount,
    settings,
    shuffle_write_metrics,
    write_files,
)
from tripleframe.loading.archive import ArchiveIndex
from tripleframe.loading.folders import parse_crawl_records
from tripleframe.sources.files import RdfFiles

FILES = {
    "_temporary/a.nq": '<x:b> <x:p> "1" <x:g> .\n' * 2
    + "junk\n<x:é z> <x:p> <x:o> <x:g> .\r\n",
    "_spark_metadata/.b.NT": "_:n <x:p> <x:o> .\n<x:a> <x:p> <x:o> .\n<x:m> <x:q> <x:o> .",
    "k=v/c.trig": "@prefix x: <x:> . x:g { x:a x:q 1 } x:k x:q 2 .",
    "d.rdf": '<r:Description xmlns:r="http://www.w3.org/1999/02/22-rdf-syntax-ns#"'
    ' xmlns:x="x:" r:about="x:z" x:r="3"/>',
    "empty.ttl": "",
    "broken.ttl": "<x:a> <x:p> 1 .\n?",
    "plain.nt.gz": "<x:a> <x:p> <x:o> .",
}
DUMP, TRIPLES, TRIG, XML = list(FILES)[:4]
STATEMENTS = [
    *[(DUMP, "x:g", "x:b", "x:p", "1")] * 2,
    (DUMP, "x:g", "x:é z", "x:p", "x:o"),
    (TRIPLES, None, "n", "x:p", "x:o"),
    (TRIPLES, None, "x:a", "x:p", "x:o"),
    (TRIPLES, None, "x:m", "x:q", "x:o"),
    (TRIG, "x:g", "x:a", "x:q", "1"),
    (TRIG, None, "x:k", "x:q", "2"),
    (XML, None, "x:z", "x:r", "3"),
]
COLUMNS = ["graph", "subject", "predicate", "object"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Return a folder containing an archive and its index, built and written through a mount."""
    folder = tmp_path_factory.mktemp("store")
    write_files(folder / "archive", FILES)
    with hadoop_only_mount(spark, str(folder)) as mount_uri:
        ArchiveIndex(spark, f"{mount_uri}/archive", f"{mount_uri}/index").build()
    return folder


@pytest.fixture(scope="module")
def index(spark, root):
    return ArchiveIndex(spark, f"{root}/archive", f"{root}/index")


def test_entries_aggregate_by_file_graph_and_predicate(index):
    assert row_multiset(index.entries()) == row_multiset(
        [
            (DUMP, "x:g", "x:p", 3, "x:b", "x:é z"),
            (TRIPLES, None, "x:p", 2, "n", "x:a"),
            (TRIPLES, None, "x:q", 1, "x:m", "x:m"),
            (TRIG, "x:g", "x:q", 1, "x:a", "x:a"),
            (TRIG, None, "x:q", 1, "x:k", "x:k"),
            (XML, None, "x:r", 1, "x:z", "x:z"),
        ]
    )
    assert row_multiset(index.unreadable()) == row_multiset(
        [
            ("broken.ttl", "Invalid syntax", 2),
            ("plain.nt.gz", "Cannot determine file type", None),
        ]
    )


@pytest.mark.parametrize(
    ("terms", "opened"),
    [
        ({}, {DUMP, TRIPLES, TRIG, XML}),
        ({"graph": "x:g"}, {DUMP, TRIG}),
        ({"graph": None, "predicate": "x:p"}, {TRIPLES}),
        ({"subject": "x:k"}, {DUMP, TRIG}),
        ({"predicate": "x:absent"}, set()),
    ],
)
def test_lookup_matches_filtered_full_scan(index, terms, opened):
    def matches_terms(row):
        return all(
            row[1 + COLUMNS.index(name)] == value for name, value in terms.items()
        )

    assert {row.path for row in index.files(**terms).collect()} == opened
    assert row_multiset(index.lookup(COLUMNS, **terms)) == row_multiset(
        filter(matches_terms, STATEMENTS)
    )


def test_lookup_skips_files_pruned_by_index(spark, root, tmp_path):
    decoy_files = dict.fromkeys([DUMP, TRIPLES, TRIG], "<x:decoy> <x:r> <x:o> .")
    relocated_index = ArchiveIndex(
        spark, write_files(tmp_path, FILES | decoy_files), f"{root}/index"
    )
    assert row_multiset(
        relocated_index.lookup(["object"], predicate="x:r")
    ) == row_multiset([(XML, "3")])


def test_lookup_rejects_filter_on_unindexed_column(index):
    with pytest.raises(ValueError, match="does not know object"):
        index.lookup(object="1")


def build_archive_index(spark, folder, files: dict) -> ArchiveIndex:
    archive_path = write_files(folder / "archive", files)
    return ArchiveIndex(spark, archive_path, f"{folder}/index", decompress=True).build()


def ntriples_with_predicates(num_predicates: int) -> bytes:
    return "".join(f"<x:s> <x:p{n}> <x:o> .\n" for n in range(num_predicates)).encode()


def test_entries_are_shuffled_once_when_listing_is_too_large_to_broadcast(
    spark, tmp_path
):
    files = dict.fromkeys(
        ["a.nt", "b.nq", "c.ttl", "d.trig"], ntriples_with_predicates(500)
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), track_spark_jobs(spark) as jobs:
        index = build_archive_index(spark, tmp_path, files)
    assert index.entries().count() == 2000
    assert shuffle_write_metrics(spark, jobs)[0] < 1.1 * 2000


def test_index_records_on_disk_size_of_plain_and_compressed_files(spark, tmp_path):
    text = ntriples_with_predicates(50)
    valid_files = {"a.nt": text, "b.ttl": text * 2, "c.nq.gz": gzip.compress(text)}
    valid_files["d.ttl.gz"] = gzip.compress(text * 3)
    edge_case_files = {
        "empty.nt": b"",
        "junk.nq": b"junk",
        "plain.nt.gz": text,
        "plain.ttl.gz": text,
    }
    index = build_archive_index(spark, tmp_path, valid_files | edge_case_files)
    assert row_multiset(index.files()) == row_multiset(
        (path, len(content)) for path, content in valid_files.items()
    )
    assert index.entries().count() == 4 * 50
    assert row_multiset(index.unreadable().select("path")) == row_multiset(
        [("plain.nt.gz",), ("plain.ttl.gz",)]
    )


def test_every_split_reports_on_disk_file_size(spark, tmp_path):
    text = ntriples_with_predicates(400)
    file_contents = {"a.ttl": text, "b.ttl.gz": gzip.compress(text), "c.nt": text}
    folder = write_files(tmp_path, file_contents)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        files = RdfFiles.matching(spark, folder, relative_to=folder, decompress=True)
        records_df = parse_crawl_records(
            files, ["subject"], piece_bytes=4000, sized=True
        )
        sizes = row_multiset(records_df.select("path", "file_size"))
    assert sizes == {
        (path, len(content)): 400 for path, content in file_contents.items()
    }


def test_archive_with_only_unknown_file_types_has_no_entries(spark, tmp_path):
    index = build_archive_index(spark, tmp_path, {"notes.txt": "text"})
    assert index.entries().count() == index.files().count() == 0
    assert row_multiset(index.unreadable()) == row_multiset(
        [("notes.txt", "Cannot determine file type", None)]
    )
