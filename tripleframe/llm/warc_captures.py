"""Convert pages to WARC records, and group WARC records into captures.

A capture is one HTTP transaction: a response, its request and any related metadata. Its records
reference each other through ``WARC-Concurrent-To`` and may appear in any order and in different
files.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    md5,
    nullif,
    nvl2,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tripleframe.llm.warc_files import RECORD_SCHEMA
from tripleframe.operators.joins import splittable_join
from tripleframe.storage import materialize, materialize_with_metrics, release

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"

_RESPONSE_TYPES = ("response", "revisit", "resource")
_HOST_AND_PATH = r"^\w+://(?:[^/?#]*@)?([^/?#]*)/?([^#]*)"
_UUID_GROUPS = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 1000, captured_at: datetime | None = None
) -> DataFrame:
    """Build a request, a response or revisit, and a metadata record for each row of ``pages``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` gets the response,
    and the others get revisit records that refer to it. Null ids sort lowest, and ties are broken
    by record id. A null ``url`` becomes ``about:blank``. Record ids are derived from the row, so
    duplicate rows produce duplicate records. Other columns are ignored. Pages are never truncated,
    and empty input returns no rows.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    normalized_pages = pages.select(
        col("page_id").cast("long"),
        _escape_header_uri(coalesce(col("url").cast("string"), lit(UNKNOWN_URI))).alias(
            "uri"
        ),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    original_id = F.max(struct("page_id", _record_id("answer").alias("id")))["id"]
    originals = materialize(
        normalized_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original_id.alias("original_id"), count("*").alias("pages"))
        .filter("pages > 1")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return (
        splittable_join(normalized_pages, originals, ["digest"], "left")
        .withColumn("answer_id", _record_id("answer"))
        .select(inline(array(*_build_capture_records(lit(date)))))
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group WARC records into one row per capture.

    The output columns are ``capture_id``, ``response``, ``requests``, ``metadata`` and ``original``.

    ``records`` must have ``record_id``, ``record_type``, ``concurrent_to`` and ``refers_to``. All
    input columns are nested in structs, regardless of name. A response, revisit or resource record
    becomes a capture's ``response``. A request or metadata record is assigned to the capture that
    it references or is referenced by, or else to the nearest one along a chain of concurrent
    records, with ties broken by smallest id. An unmatched record gets its own row with a null
    response. Other record types are dropped.

    A revisit's ``original`` holds the ``response`` and ``metadata`` of the capture it refers to, if
    present. Duplicate responses produce duplicate captures, while other records are deduplicated.
    A record with a null id is keyed by a digest of its columns. Values are never truncated, and
    empty input returns no rows.
    """
    record = struct("*")
    record_key = coalesce("record_id", sha2(to_json(record), 256))
    keyed_records = materialize(
        records.select(record_key.alias("id"), record.alias("record"))
    )
    type_col = col("record.record_type")
    responses = keyed_records.filter(type_col.isin(*_RESPONSE_TYPES)).toDF(
        "capture_id", "response"
    )
    related_records = keyed_records.filter(
        type_col.isin("request", "metadata")
    ).dropDuplicates(["id"])

    def collect_records(record_type: str) -> Column:
        collected = collect_list(when(type_col == record_type, col("record")))
        return array_sort(collected, _compare_by_record_id)

    levels = list(
        _resolve_capture_membership(
            keyed_records, responses.select("capture_id").distinct()
        )
    )
    related_by_capture = (
        related_records.join(reduce(DataFrame.union, levels).dropna(), "id", "left")
        .groupBy(coalesce("capture_id", "id").alias("capture_id"))
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    non_null_arrays = {
        name: coalesce(name, array()) for name in ("requests", "metadata")
    }
    captures = materialize(
        responses.join(related_by_capture, "capture_id", "full").withColumns(
            non_null_arrays
        )
    )
    release(keyed_records, *levels)
    return _resolve_revisits(captures)


def _resolve_capture_membership(
    keyed_records: DataFrame, capture_ids: DataFrame
) -> Iterator[DataFrame]:
    """Assign each record to its nearest capture by breadth-first search.

    Yields one materialized DataFrame per level. Each lists the linked records that were unassigned
    before that level, with a null ``capture_id`` for those that remain unassigned.
    """
    references = keyed_records.select(
        "id", explode("record.concurrent_to").alias("other")
    )
    edges = references.selectExpr("stack(2, id, other, other, id) AS (id, other)")
    edges = splittable_join(edges, capture_ids.toDF("id"), ["id"], "left_anti")
    frontier = capture_ids.selectExpr("capture_id AS id", "capture_id")
    while True:
        candidates = splittable_join(
            edges, frontier.toDF("other", "capture_id"), ["other"], "left"
        )
        nearest = candidates.groupBy("id").agg(F.min("capture_id").alias("capture_id"))
        level, (n_assigned, n_pending) = materialize_with_metrics(
            nearest, count("capture_id"), count("*")
        )
        yield level
        if n_assigned in (0, n_pending):
            break
        previous_edges, frontier = edges, level.dropna()
        edges = materialize(
            splittable_join(edges, frontier.select("id"), ["id"], "left_anti")
        )
        release(previous_edges)
    release(edges)


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    is_revisit = expr("response.record_type <=> 'revisit'")
    revisits = captures.filter(is_revisit).select(
        "*", col("response.refers_to").alias("wanted")
    )
    candidates = captures.filter(~is_revisit).select(
        col("capture_id").alias("wanted"),
        struct("response", "metadata").alias("original"),
    )
    referenced_ids = revisits.select("wanted").distinct()
    originals = candidates.join(referenced_ids, "wanted", "left_semi").dropDuplicates(
        ["wanted"]
    )
    resolved = splittable_join(revisits, originals, ["wanted"], "left").drop("wanted")
    return resolved.unionByName(captures.filter(~is_revisit), allowMissingColumns=True)


def _compare_by_record_id(one: Column, other: Column) -> Column:
    left_id = one["record_id"]
    right_id = other["record_id"]
    return when(left_id < right_id, -1).when(left_id > right_id, 1).otherwise(0)


def _build_capture_records(date: Column) -> list[Column]:
    """Build a page's request, response or revisit, and metadata as ``RECORD_SCHEMA`` structs."""

    def build_record(**values: Column) -> Column:
        values |= {"date": date, "target_uri": col("uri")}
        schema = StructType.fromDDL(RECORD_SCHEMA)
        return struct(*(values.get(name, lit(None)) for name in schema.names)).cast(
            schema
        )

    def concat_text(*parts: Column | str) -> Column:
        return concat(*(lit(part).cast("string") for part in parts))

    refers_to = nullif("original_id", "answer_id")
    host, path = (regexp_extract("uri", _HOST_AND_PATH, n) for n in (1, 2))
    request = build_record(
        record_type=lit("request"),
        record_id=_record_id("request"),
        concurrent_to=array("answer_id"),
        content_type=lit("application/http; msgtype=request"),
        http_headers=concat_text(
            "GET /", path, " HTTP/1.1\r\nHost: ", host, "\r\n\r\n"
        ),
    )
    response = build_record(
        record_type=nvl2(refers_to, lit("revisit"), lit("response")),
        record_id=col("answer_id"),
        refers_to=refers_to,
        other_headers=when(
            refers_to.isNotNull(), lit([f"WARC-Profile: {REVISIT_PROFILE}"])
        ),
        payload_digest=concat_text("sha1:", col("digest")),
        content_type=lit("application/http; msgtype=response"),
        http_headers=concat_text(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ",
            length("payload"),
            "\r\n\r\n",
        ),
        payload=when(refers_to.isNull(), col("payload")),
    )
    metadata = build_record(
        record_type=lit("metadata"),
        record_id=_record_id("metadata"),
        concurrent_to=array("answer_id"),
        content_type=lit("application/warc-fields"),
        payload=concat_text("page-id: ", col("page_id"), "\r\n"),
    )
    return [request, response, metadata]


def _record_id(role: str) -> Column:
    """Return a name-based UUID for one of a page's records, so task retries write the same id."""
    hex_digest = md5(concat_ws(" ", lit(role), "digest", "uri", "page_id"))
    return regexp_replace(hex_digest, _UUID_GROUPS, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _escape_header_uri(uri: Column) -> Column:
    for char in " \t\n\v\f\r":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri
