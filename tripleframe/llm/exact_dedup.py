"""Exact deduplication with stateful Structured Streaming.

Documents are appended to a content store, which is the source of a streaming query. State is stored
in RocksDB and never expires. For each digest it holds the row count, the ID of the row to keep, and
a locator (file and row index) for the first text, but never the text itself. Each micro-batch is
partially aggregated before the state update, so a huge duplicate group costs one row per task.

Whenever a digest repeats, the texts are fetched by locator and compared in full. If they differ,
the digest is recorded as a hash collision and its rows are grouped by content instead.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    current_timestamp,
    decode,
    encode,
    expr,
    is_valid_utf8,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    translate,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tripleframe.access import RangeReader, read_bytes
from tripleframe.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_kept_rows,
    select_keyed_texts,
)
from tripleframe.loading.batches import Batch, BatchLog
from tripleframe.operators.joins import splittable_join, repartition_for_compute
from tripleframe.session import default_settings
from tripleframe.storage import (
    materialize,
    names_in,
    qualify_path,
    release,
    temporary_folder,
)
from tripleframe.streaming.job import MergeOnReadTable, StreamJob

_CONTENT_SCHEMA = f"{KEY_SCHEMA}, doc_id long, content string, digest string"
_LOCATOR = "struct<file string, row long>"
_GROUP_SCHEMA = (
    f"digest string, keeper struct<doc_id long, _tag long, locator {_LOCATOR}>, group_size long,"
    " collided boolean"
)
_STATE_STORE = "spark.sql.streaming.stateStore"
_FETCH_BATCH_SIZE = 1024


def sha256(content: Column) -> Column:
    return sha2(content, 256)


class ExactDeduplicator(StreamJob):
    """Finds exact duplicates in a growing corpus. The job can be stopped and resumed from ``root``.

    Call ``append`` for each batch of documents, and pass ``arrivals()`` to ``catch_up`` or
    ``start``.
    """

    settings = {
        f"{_STATE_STORE}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
        f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "256",
        # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
        f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(spark, root)
        self._digest = digest
        self.store = f"{root}/content"
        self._log = BatchLog(spark, root)
        self._groups = MergeOnReadTable(
            self._log, "groups", _GROUP_SCHEMA, _latest_group_states
        )

    def append(self, documents: DataFrame) -> None:
        """Append documents to the content store, lowercasing ASCII letters."""
        content = _ascii_lower(col("text")).alias("content")
        normalized_df = select_keyed_texts(documents).select(
            *KEY_COLUMNS, "doc_id", content
        )
        hashed_df = normalized_df.withColumn("digest", self._digest(col("content")))
        hashed_df.write.parquet(self.store, "append")

    def arrivals(self, **options) -> DataFrame:
        """Read the content store as a stream. ``options`` are passed to Spark's file source."""
        reader = self.spark.readStream.schema(_CONTENT_SCHEMA).options(**options)
        return _with_locator(reader.parquet(self.store)).drop("content")

    def verdicts(self) -> DataFrame:
        """Return the rows processed so far, each with the current state of its duplicate group."""
        files_df = self._log.read("files", "file string", self._log.committed())
        content_df = _with_locator(
            self.spark.read.schema(_CONTENT_SCHEMA).parquet(self.store)
        )
        processed_df = splittable_join(
            content_df.select("*", "locator.file"), files_df, ["file"], "left_semi"
        )
        groups_df = materialize(self._groups.read())
        joined_df = splittable_join(
            processed_df.drop("content"), groups_df.filter("NOT collided"), ["digest"]
        )
        if not (
            collisions_df := groups_df.filter("collided").select("digest")
        ).isEmpty():
            colliding_df = splittable_join(
                processed_df, collisions_df, ["digest"], "left_semi"
            )
            regrouped_df = splittable_join(
                colliding_df,
                colliding_df.groupBy("content").agg(*_group_aggregates()),
                ["content"],
            )
            joined_df = joined_df.unionByName(regrouped_df, allowMissingColumns=True)
        result_exprs = [
            "keeper.doc_id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
        ]
        results_df = materialize(
            joined_df.selectExpr(*KEY_COLUMNS, "doc_id", *result_exprs, "digest")
        )
        release(groups_df)
        return results_df

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        first_locator = F.min(struct("seen_at", "locator"))["locator"].alias("locator")
        timestamped_df = stream.withColumn("seen_at", current_timestamp())
        state_df = timestamped_df.groupBy("digest").agg(
            first_locator, *_group_aggregates()
        )
        combined_df = state_df.unionByName(
            stream.select("digest", "locator"), allowMissingColumns=True
        )
        return combined_df.writeStream.outputMode("update").foreachBatch(self._record)

    def _record(self, output: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch. ``output`` holds its updated state rows and input row locators."""
        # Avoid the stream's cloned session, where executors would start and keep extra Python workers.
        batch_df = materialize(output, reader=self.spark)
        groups_df = batch_df.dropna(subset="keeper")

        def build_group_updates(batch: Batch) -> DataFrame:
            batch.write(
                "files",
                batch_df.filter("keeper IS NULL").select("locator.file").distinct(),
            )
            duplicate_digests_df = groups_df.filter("group_size > 1").select("digest")
            locators_df = splittable_join(
                batch_df, duplicate_digests_df, ["digest"]
            ).select("locator.*")
            collisions_df = batch.write("collisions", self._collisions(locators_df))
            flagged_df = groups_df.join(
                collisions_df.withColumn("collided", lit(True)), "digest", "left"
            )
            return flagged_df.drop("locator").fillna(False, "collided")

        self._groups.upsert(batch_id, build_group_updates)
        release(batch_df)

    def _collisions(self, locators_df: DataFrame) -> DataFrame:
        """Return the digests that map to more than one distinct text.

        Only the texts referenced by ``locators_df`` are compared and shuffled.
        """
        file_path = concat(
            lit(f"{qualify_path(self.spark, self.store)}/"), "file"
        ).alias("file")
        bitmaps_df = locators_df.groupBy(
            file_path, expr("bitmap_bucket_number(row + 1) AS bucket")
        ).agg(expr("bitmap_construct_agg(bitmap_bit_position(row + 1)) AS bits"))
        row_bitmaps = collect_list(struct("bucket", "bits")).alias("wanted")
        chunks_df = read_bytes(
            repartition_for_compute(bitmaps_df, "file").groupBy("file").agg(row_bitmaps)
        )
        texts_df = chunks_df.mapInArrow(
            _fetch_content_rows, "digest string, content string"
        ).distinct()
        return texts_df.groupBy("digest").count().filter("count > 1").select("digest")


def find_exact_duplicates(documents: DataFrame, micro_batches: int = 1) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    Texts are duplicates if they are identical after lowercasing ASCII letters; ``digest`` is the
    SHA-256 of that normalized text. Null text is treated as empty. Each group keeps the row with the
    largest ``doc_id``, with nulls ordered lowest. Identical rows are counted separately, and exactly
    one row per group is ``kept``. Other columns are ignored. Texts are never truncated, and empty
    input returns no rows.

    The corpus is processed in up to ``micro_batches`` batches, which does not affect the result.
    """
    return _compute_dedup_results(documents, micro_batches).drop(*KEY_COLUMNS)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    deduplicated_df = select_kept_rows(
        documents, results_df := _compute_dedup_results(documents)
    )
    release(results_df)
    return deduplicated_df


def _compute_dedup_results(documents: DataFrame, micro_batches: int = 1) -> DataFrame:
    spark = documents.sparkSession
    # With a single micro-batch the state is never read again, so unload it from executor memory.
    unload_conf = {f"{_STATE_STORE}.unloadOnCommit": str(micro_batches == 1)}
    with temporary_folder(spark, "exact-dedup") as root, default_settings(
        spark, unload_conf
    ):
        job = ExactDeduplicator(spark, root)
        job.append(documents)
        num_files = sum(
            name.endswith(".parquet") for name in names_in(spark, job.store)
        )
        job.catch_up(
            job.arrivals(
                maxFilesPerTrigger=max(math.ceil(num_files / micro_batches), 1)
            )
        )
        return job.verdicts()


def _fetch_content_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows selected by the ``wanted`` bitmaps from each referenced content store file."""
    for reader in RangeReader.all_in(batches):
        parquet_file = pq.ParquetFile(pa.BufferReader(reader.read()))
        offset = 0
        row_mask = np.zeros(parquet_file.metadata.num_rows, bool)
        for bitmap in reader.row["wanted"]:
            bits = np.unpackbits(
                np.frombuffer(bitmap["bits"], np.uint8), bitorder="little"
            )
            row_mask[np.flatnonzero(bits) + (bitmap["bucket"] - 1) * len(bits)] = True
        for batch in parquet_file.iter_batches(
            _FETCH_BATCH_SIZE, columns=["digest", "content"]
        ):
            yield batch.filter(row_mask[offset : (offset := offset + len(batch))])


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only.

    Non-ASCII text is translated byte by byte, which is slower but preserves all other bytes.
    """
    is_ascii = is_valid_utf8(text) & (length(text) == octet_length(text))
    latin1_text = decode(text.cast("binary"), "ISO-8859-1")
    lowercased = translate(latin1_text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(
        encode(lowercased, "ISO-8859-1").cast("string")
    )


def _with_locator(content_df: DataFrame) -> DataFrame:
    return content_df.selectExpr(
        "*",
        "struct(_metadata.file_name AS file, _metadata.row_index AS row) AS locator",
    )


def _group_aggregates() -> list[Column]:
    keeper = F.max(struct("doc_id", "_tag", "locator"))
    return [keeper.alias("keeper"), count("*").alias("group_size")]


def _latest_group_states(versions: DataFrame) -> DataFrame:
    """Return the latest state for each digest.

    ``keeper``, ``group_size`` and ``collided`` never decrease, so the maximum is the latest value.
    """
    max_exprs = (
        F.max(name).alias(name) for name in ("keeper", "group_size", "collided")
    )
    return versions.groupBy("digest").agg(*max_exprs)
