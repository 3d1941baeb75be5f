"""Read and write WARC archives (ISO 28500) as DataFrames of records.

Tasks stream files on any Spark-supported filesystem, so only a few records are held in memory at a
time, regardless of archive size.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    regexp_replace,
    spark_partition_id,
    transform,
)

from tripleframe.access import RangeReader, read_bytes, write_files
from tripleframe.errors import NoFilesError, TripleframeError
from tripleframe.llm.frames import arrow_type, block_udf
from tripleframe.llm.words import BLOCK_SIZE
from tripleframe.operators.joins import repartition_for_compute
from tripleframe.sources.listing import list_data_files
from tripleframe.storage import create_marker, release

# WARC header fields that map to dedicated columns.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = (
    f"{', '.join(f'{name} string' for name in HEADERS)}, concurrent_to array<string>,"
    " other_headers array<string>, http_headers binary, payload binary"
)

_COLUMN_BY_FIELD = {field.lower(): column for column, field in HEADERS.items()}
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 31
_BUFFER_BYTES = 2**18
_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n")


def write_warc(records: DataFrame, folder: str, level: int = 1) -> int:
    """Write ``RECORD_SCHEMA`` rows to a new directory and return the record count.

    Each partition becomes one ``.warc.gz`` with a gzip member per record. A file gets its final
    name only when complete, and task retries reuse that name, so no record is lost or duplicated.
    Null fields are omitted, and line breaks in header values are replaced with spaces. Extra
    columns are ignored. An empty DataFrame produces a directory with no archives.
    """

    def compress(serialized: pa.Array) -> pa.Array:
        members = [
            zlib.compress(item.as_buffer(), level, _GZIP_WINDOW_BITS)
            for item in serialized
        ]
        return pa.array(members, pa.binary())

    file_name = format_string("part-%05d.warc.gz", spark_partition_id()).alias("name")
    content = block_udf(compress, "binary")(_serialize_record()).alias("content")
    written_files = write_files(records.select(file_name, content), folder)
    (record_count,) = written_files.agg(F.sum("pieces")).first()
    release(written_files)
    create_marker(records.sparkSession, f"{folder}/_SUCCESS")
    return record_count or 0


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives from a path or glob, adding a source ``file`` column.

    HTTP messages are split into ``http_headers`` and ``payload``; other blocks go entirely into
    ``payload``. Missing fields are null, and empty files yield no records. A truncated or malformed
    archive fails the read with an error naming the file. All files are read regardless of name,
    except an empty ``_SUCCESS`` and checksum files. Raises ``NoFilesError`` if nothing matches.
    """
    schema = f"{RECORD_SCHEMA}, file string"
    arrow_schema = pa.schema(arrow_type(schema))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for archive in RangeReader.all_in(batches):
            for record, record_bytes in _read_archive_records(archive):
                records.append(record)
                if (buffered_bytes := buffered_bytes + record_bytes) >= BLOCK_SIZE:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    if (files := list_data_files(spark, path)).isEmpty():
        raise NoFilesError(f"No files found matching: {path}")
    archives = repartition_for_compute(files.filter("left_out IS NULL").select("file"))
    return read_bytes(archives).mapInArrow(read_partition, schema)


def _serialize_record() -> Column:
    parts = (coalesce(name, lit(b"")) for name in ("http_headers", "payload"))
    block = concat(*parts)
    lines = concat(
        array(
            *(concat(lit(f"{field}: "), column) for column, field in HEADERS.items())
        ),
        expr(
            "transform(coalesce(concurrent_to, array()), id -> 'WARC-Concurrent-To: ' || id)"
        ),
        coalesce("other_headers", array()),
        array(concat(lit("Content-Length: "), F.length(block))),
    )
    sanitized_lines = transform(lines, lambda line: regexp_replace(line, "[\r\n]", " "))
    header = concat_ws("\r\n", lit("WARC/1.1"), sanitized_lines, lit("\r\n"))
    return concat(header.cast("binary"), block, lit(b"\r\n\r\n"))


def _read_archive_records(archive: RangeReader) -> Iterator[tuple[dict, int]]:
    """Yield each record in an archive with its size in bytes."""
    file = archive.row["file"]
    stream = io.BufferedReader(archive, _BUFFER_BYTES)
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(
            pa.CompressedInputStream(stream, "gzip"), _BUFFER_BYTES
        )
    try:
        while header := _read_header_lines(stream):
            record, length = _parse_header(header)
            if len(block := stream.read(length)) < length:
                raise ValueError("the last record is cut short")
            if record.get("content_type", "").lower().startswith("application/http"):
                split_at = (
                    match.end()
                    if (match := _END_OF_HTTP_HEADERS.search(block))
                    else length
                )
                record["http_headers"], block = block[:split_at], block[split_at:]
            yield record | {"payload": block, "file": file}, length + sum(
                map(len, header)
            )
    except (OSError, ValueError) as error:
        raise TripleframeError(f"Cannot read the archive {file}: {error}") from error


def _read_header_lines(stream: io.BufferedReader) -> list[str]:
    """Read the next record's header, joining folded lines. Return an empty list at EOF."""
    lines = []
    for line in stream:
        text = line.strip().decode(errors="replace")
        if not text:
            if lines:
                break
        elif not lines and not text.startswith("WARC/"):
            raise ValueError(f"a record begins with {text[:40]!r}")
        elif lines and line[0] in b" \t":
            lines[-1] += f" {text}"
        else:
            lines.append(text)
    return lines


def _parse_header(lines: list[str]) -> tuple[dict, int]:
    record = {"concurrent_to": [], "other_headers": []}
    content_length = ""
    for line in lines[1:]:
        field, _, value = line.partition(":")
        field = field.rstrip().lower()
        value = value.lstrip(" \t")
        if field in _COLUMN_BY_FIELD:
            record[_COLUMN_BY_FIELD[field]] = value
        elif field == "warc-concurrent-to":
            record["concurrent_to"].append(value)
        elif field == "content-length":
            content_length = value
        else:
            record["other_headers"].append(line)
    if not content_length.isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return record, int(content_length)
