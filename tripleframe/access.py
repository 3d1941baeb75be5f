"""List, read and write files on the executors, using paths from a DataFrame.

All I/O uses the Hadoop FileSystem API with the session's configuration, so any storage system,
mount or credential available to Spark works here. Unlike Spark's file sources, these functions
include hidden files, read arbitrary byte ranges, and never collect the paths to the driver.
"""

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tripleframe import jvm
from tripleframe.errors import UNREADABLE_FILE, TripleframeError, UnreadableFileError
from tripleframe.storage import materialize, names_in, qualify_path, temporary_folder

_HADOOP_SETTINGS = {
    # The default LocalFileSystem hides checksum files and cannot open paths containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    # Don't cache ViewFs mounts, reuse their targets' clients, and don't list them as symlinks.
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
    "fs.viewfs.mount.links.as.symlinks": "false",
}
_WHOLE_FILE_RANGE = {"codec": "string(NULL)", "start": "0L", "end": "bigint(NULL)"}
_CHUNK_SCHEMA = "position long, content {}, ends_range boolean, failure string"


def mount(spark: SparkSession, name: str, **folders: str) -> str:
    """Mount ``folders`` from any file systems under a single ViewFs root and return its URI."""
    for link, folder in folders.items():
        spark.conf.set(
            f"fs.viewfs.mounttable.{name}.link./{link}",
            qualify_path(spark, folder, True),
        )
    return f"viewfs://{name}"


def walk(folders: DataFrame, names_per_task: int) -> DataFrame:
    """List the paths matching each row's ``pattern`` under its ``file`` folder, with ``size``.

    Listings are paginated. After ``names_per_task`` entries, a task stops descending and returns
    any further folders it finds, each with the remaining ``pattern`` to match under it.
    """
    function = _create_java_function(folders.sparkSession, "ListFiles").sharing(
        names_per_task
    )
    schema = "file string, pattern string, size long"
    return jvm.map_partitions(folders.select("file", "pattern"), function, schema)


def read_bytes(ranges: DataFrame) -> DataFrame:
    """Read each row's ``file``, using the optional ``codec``, ``start`` and ``end`` columns.

    Each input row yields one row per ``content`` chunk, in order, with the chunk's ``position`` in
    the range and an ``ends_range`` flag. A null path, missing file, permission error or
    decompression error yields a final row with ``failure`` set and no content. Other storage
    errors are not specific to the file, so they fail the task and let Spark retry it.
    """
    return _read_ranges(ranges, "ReadBytes", "binary")


def read_line_chunks(splits: DataFrame) -> DataFrame:
    """Like :func:`read_bytes`, but ``content`` is an array of lines and ``position`` counts lines.

    Lines are LF-delimited. Splits covering an uncompressed or bzip2 file yield each line exactly
    once.
    """
    return _read_ranges(splits, "ReadLines", "array<binary>")


def failure_message() -> Column:
    return concat(lit(f"{UNREADABLE_FILE} "), "file", lit(": "), "failure")


class RangeReader(io.RawIOBase):
    """A stream over one byte range in a Python task. Failures raise :class:`UnreadableFileError`."""

    def __init__(self, first_chunk: dict, remaining_chunks: Iterator[dict]):
        self.row = first_chunk
        self._others = remaining_chunks
        self._begin(first_chunk)

    @staticmethod
    def all_in(batches: Iterable[pa.RecordBatch]) -> Iterator["RangeReader"]:
        """Yield a reader per range in :func:`read_bytes` output, each valid until the next."""
        chunks = (row for batch in batches for row in _iter_rows(batch))
        for first_chunk in chunks:
            yield (reader := RangeReader(first_chunk, chunks))
            while not reader._chunk["ends_range"]:
                reader._chunk = next(chunks)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._content.readinto(buffer)
        while len(buffer) and not bytes_read and not self._chunk["ends_range"]:
            self._begin(next(self._others))
            bytes_read = self._content.readinto(buffer)
        if failure := self._chunk["failure"]:
            raise UnreadableFileError(
                f"{UNREADABLE_FILE} {self.row['file']}: {failure}"
            )
        return bytes_read

    def _begin(self, chunk: dict) -> None:
        self._chunk, self._content = chunk, io.BytesIO(chunk.pop("content"))


def write_files(chunks: DataFrame, folder: str, append: bool = False) -> DataFrame:
    """Write the ``content`` for each ``name`` to a file in a new or empty folder.

    Rows with the same name must be contiguous within one partition. Files become visible only when
    complete, and a retried task writes the same names, so retries are idempotent. Returns a
    materialized DataFrame with each ``file``, its ``size`` and its chunk count (``pieces``).

    With ``append``, the folder may already contain files, and the caller must ensure that the
    names don't collide with them.
    """
    spark, name = chunks.sparkSession, col("name")
    folder = qualify_path(spark, folder)
    if not append and names_in(spark, folder):
        raise TripleframeError(f"{folder} is not empty")
    path_traversal_error = raise_error(concat(name, lit(f" lies outside {folder}")))
    path = concat(lit(f"{folder}/"), name)
    rows = chunks.select(
        when(name.rlike(r"(?:\A|/)\.\.(?:/|\z)"), path_traversal_error).otherwise(path),
        coalesce(col("content").cast("binary"), lit(b"")),
    )
    with temporary_folder(spark, "_temporary", parent=folder) as staging_dir:
        function = _create_java_function(spark, "WriteFiles").through(staging_dir)
        schema = "file string, size long, pieces long"
        return materialize(jvm.map_partitions(rows, function, schema))


def register_file_content(spark: SparkSession, name: str) -> None:
    """Register a SQL UDF that returns a small file's bytes, or null if the file is missing."""
    binary_type = spark._jvm.org.apache.spark.sql.types.DataTypes.BinaryType
    spark._jsparkSession.udf().register(
        name, _create_java_function(spark, "ReadSmallFile"), binary_type
    )


def _read_ranges(ranges: DataFrame, reader_class: str, content_type: str) -> DataFrame:
    defaults = [
        f"{value} AS {name}"
        for name, value in _WHOLE_FILE_RANGE.items()
        if name not in ranges.columns
    ]
    ranges = ranges.selectExpr("*", *defaults)
    schema = f"{ranges.schema.toDDL()}, {_CHUNK_SCHEMA.format(content_type)}"
    return jvm.map_partitions(
        ranges, _create_java_function(ranges.sparkSession, reader_class), schema
    )


def _iter_rows(batch: pa.RecordBatch, slice_size: int = 16) -> Iterator[dict]:
    for start in range(0, len(batch), slice_size):
        yield from batch.slice(start, slice_size).to_pylist()


def _create_java_function(spark: SparkSession, name: str) -> JavaObject:
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for key, value in _HADOOP_SETTINGS.items():
        hadoop_conf.set(key, value)
    serializable_conf = spark._jvm.org.apache.spark.util.SerializableConfiguration(
        hadoop_conf
    )
    return jvm.new_instance(spark, name).using(spark._jsc.broadcast(serializable_conf))
