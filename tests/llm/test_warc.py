import gzip
import hashlib

import pytest

from tests.llm.corpora import create_corpus_df
from tests.support import row_multiset, hadoop_only_mount, write_files
from tripleframe.errors import TripleframeError
from tripleframe.llm import jobs
from tripleframe.llm.warc_captures import assemble_captures, build_page_records
from tripleframe.llm.warc_files import read_warc, write_warc

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. One body contains a WARC record header, and one URL attempts header injection.
PAGES = [
    (1, "http://a.example/x?y#z", "é" * 500),
    (7, "http://b.example", "é" * 500),
    (7, "http://b.example", "é" * 500),
    (None, "http://c.example/", "é" * 500),
    (2, None, "x" * 999),
    (3, "http://a.example/ \r\nWARC-Type: revisit", "x" * 999),
    (4, "", None),
    (5, "http://a.example/", ""),
    (
        6,
        "http://a.example/ü",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 200_000,
    ),
]


def create_pages_df(spark, rows):
    return create_corpus_df(spark, rows, schema=PAGE_SCHEMA)


def record(
    record_type: str, record_id: str | None, *concurrent_ids: str, block: str = ""
) -> bytes:
    headers = [
        f"warc-type:\r\n  {record_type}",
        *(f"WARC-Concurrent-To: <{c}>" for c in concurrent_ids),
    ]
    headers += [f"WARC-Record-ID: <{record_id}>"] * bool(record_id) + [
        f"Content-Length: {len(block)}"
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", block, "", ""]).encode()


def test_job_handles_edge_case_pages(spark, tmp_path):
    create_pages_df(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_original_id = (
            ("revisit", 7) if page_id in (1, None) else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_original_id,
            )
        )
    assert row_multiset(jobs.warc_round_trip(spark, str(tmp_path))) == row_multiset(
        expected
    )


def test_records_round_trip_through_archive(spark, tmp_path):
    records_df = build_page_records(create_pages_df(spark, PAGES))
    output_dir = str(tmp_path / "a crawl")
    assert write_warc(records_df, output_dir) == 3 * len(PAGES)
    columns = [
        "record_id",
        "record_type",
        "target_uri",
        "http_headers",
        "coalesce(payload, X'')",
    ]
    assert row_multiset(
        read_warc(spark, output_dir).selectExpr(*columns)
    ) == row_multiset(records_df.selectExpr(*columns))
    for archive in (tmp_path / "a crawl").glob("*.warc.gz"):
        content = gzip.decompress(archive.read_bytes())
        assert content.startswith(
            b"WARC/1.1\r\nWARC-Type: request\r\n"
        ) and content.endswith(b"\r\n\r\n")
    with pytest.raises(TripleframeError, match="not empty"):
        write_warc(records_df, output_dir)


def test_assembles_captures_across_files_and_link_directions(spark, tmp_path):
    plain_archive = record("response", "r1", "q1", block="one") + record(
        "metadata", "m2", "r2"
    )
    plain_archive += record("warcinfo", "info") + record("request", "lost", "gone")
    gzip_records = [
        record("request", "q1"),
        record("metadata", "m1", "q1"),
        record("resource", "r2"),
    ]
    gzip_records += [
        record("metadata", "m2", "r2"),
        record("metadata", "m0", "r2", "r1"),
    ]
    gzip_records += [record("response", None, block="nameless")]
    files = {
        "1.warc": plain_archive,
        "2.warc.gz": b"".join(map(gzip.compress, gzip_records)),
        "3.warc": b"",
    }
    captures_df = assemble_captures(read_warc(spark, write_files(tmp_path, files)))
    id_exprs = [
        f"{column}.record_id AS {column}"
        for column in ("response", "requests", "metadata")
    ]
    assert row_multiset(
        captures_df.selectExpr(*id_exprs, "string(response.payload)")
    ) == row_multiset(
        [
            ("<r1>", ["<q1>"], ["<m0>", "<m1>"], "one"),
            ("<r2>", [], ["<m2>"], ""),
            (None, ["<lost>"], [], None),
            (None, [], [], "nameless"),
        ]
    )


def test_transitively_linked_records_are_assigned_to_nearest_capture(spark, tmp_path):
    records = [record("response", "r1"), record("request", "m0", "r1")]
    records += [record("metadata", f"m{n}", f"m{n - 1}") for n in range(1, 9)]
    records += [record("response", "r2", "m8")]
    records += [record("metadata", "x", "y"), record("metadata", "y", "x")]
    input_dir = write_files(tmp_path, {"1.warc": b"".join(records)})
    id_exprs = [
        f"{column}.record_id AS {column}"
        for column in ("response", "requests", "metadata")
    ]
    assert row_multiset(
        assemble_captures(read_warc(spark, input_dir)).selectExpr(*id_exprs)
    ) == row_multiset(
        [
            ("<r1>", ["<m0>"], ["<m1>", "<m2>", "<m3>", "<m4>"]),
            ("<r2>", [], ["<m5>", "<m6>", "<m7>", "<m8>"]),
            (None, [], ["<x>"]),
            (None, [], ["<y>"]),
        ]
    )


@pytest.mark.parametrize(
    "content", [record("response", "r", block="x" * 50)[:-20], b"<html>"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    with pytest.raises(Exception, match=r"Cannot read the archive .*bad\.warc"):
        read_warc(spark, write_files(tmp_path, {"bad.warc": content})).count()


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert not jobs.warc_round_trip(spark, str(tmp_path)).collect()


def test_round_trip_on_hadoop_mount_includes_hidden_files(spark, tmp_path):
    names = ["a.warc", "_b.warc", ".c/d.warc"]
    local_dir = write_files(
        tmp_path, {f"in/{name}": record("resource", name) for name in names}
    )
    with hadoop_only_mount(spark, local_dir, scratch=tmp_path / "scratch") as mount_uri:
        records_df = read_warc(spark, f"{mount_uri}/in")
        assert write_warc(records_df, f"{mount_uri}/out") == 3
        copied_df = read_warc(spark, f"{mount_uri}/out").select("record_id")
        assert row_multiset(copied_df) == row_multiset((f"<{name}>",) for name in names)


def test_record_linked_to_two_captures_is_assigned_to_smaller_id(spark, tmp_path):
    archive = (
        record("response", "b")
        + record("response", "a")
        + record("request", "q", "b", "a")
    )
    captures_df = assemble_captures(
        read_warc(spark, write_files(tmp_path, {"a.warc": archive}))
    )
    assert {row.capture_id: len(row.requests) for row in captures_df.collect()} == {
        "<a>": 1,
        "<b>": 0,
    }
