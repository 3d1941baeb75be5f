"""Watch a landing folder and incrementally load new documents."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripleframe.loading.batches import Batch, BatchLog
from tripleframe.loading.folders import parse_crawl_records
from tripleframe.loading.quarantine import LOADED, OUTCOME, QUARANTINED, RoutingColumns
from tripleframe.model import TERM_COLUMNS, string_schema
from tripleframe.sources.files import RdfFiles
from tripleframe.sources.listing import LISTING_SCHEMA, list_data_files, list_files
from tripleframe.storage import (
    create_marker,
    materialize_with_cleanup,
    names_in,
    release,
)
from tripleframe.streaming.job import MergeOnReadTable, StreamJob

_FILES_PER_NOTE = 2**18


class DocumentLoader(StreamJob):
    """Append the statements from new files under ``folder``, and maintain totals per predicate.

    Spark's file source skips hidden and empty files, so ``poll`` records each new file in a manifest
    table, which the job streams through ``arrivals``. Files are then read as in ``load_crawl``, with
    large files split across tasks. A file must be fully written when it appears. If Spark jobs
    write to the folder, set ``committed_only`` to exclude their uncommitted files.
    """

    _ROUTING = RoutingColumns(
        ("source", "syntax", *TERM_COLUMNS), ("source", "syntax", "error", "error_line")
    )
    _TOTALS = "syntax string, predicate string, statements long, files long"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folder: str,
        decompress: bool = False,
        committed_only: bool = False,
    ):
        super().__init__(spark, root)
        self._committed_only = committed_only
        self._folder = folder
        self._decompress = decompress
        self._noted = f"{root}/arrivals"
        if not names_in(spark, self._noted):
            create_marker(spark, f"{self._noted}/_open")
        self._log = BatchLog(spark, root)
        self._totals = MergeOnReadTable(self._log, "totals", self._TOTALS, _add_up)

    def poll(self) -> None:
        """Append the files that have arrived since the last poll to the manifest table.

        Each manifest file in ``arrivals`` may become its own micro-batch, so the listing is
        repartitioned to about 260,000 paths per file, regardless of how many tasks produced it.
        """
        new_files_df = materialize_with_cleanup(self._unnoted)
        if num_partitions := math.ceil(new_files_df.count() / _FILES_PER_NOTE):
            new_files_df.repartition(num_partitions).write.parquet(
                self._noted, "append"
            )
        release(new_files_df)

    def keep_polling(self, interval: str = "1 minute") -> StreamingQuery:
        rate_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = rate_df.writeStream.foreachBatch(lambda *_: self.poll())
        writer = writer.option("checkpointLocation", f"{self.root}/polls")
        return writer.trigger(processingTime=interval).start()

    def arrivals(self, **options) -> DataFrame:
        """Return the manifest table as a stream. ``options`` are passed to Spark's file source."""
        return (
            self.spark.readStream.schema(LISTING_SCHEMA)
            .options(**options)
            .parquet(self._noted)
        )

    def totals(self) -> DataFrame:
        """Return the counts of ``statements`` and distinct ``files`` per syntax and predicate."""
        return self._totals.read()

    def statements(self) -> DataFrame:
        return self._records(LOADED, string_schema(*self._ROUTING.statements))

    def quarantine(self) -> DataFrame:
        columns = string_schema("source", "syntax", "error")
        return self._records(QUARANTINED, f"{columns}, error_line long")

    def _unnoted(self) -> DataFrame:
        if self._committed_only:
            listing_df = list_data_files(self.spark, self._folder, True).filter(
                "left_out IS NULL"
            )
        else:
            listing_df = list_files(self.spark, self._folder)
        manifest_df = self.spark.read.schema(LISTING_SCHEMA).parquet(self._noted)
        return listing_df.select("file", "size").join(manifest_df, "file", "left_anti")

    def _records(self, outcome: str, schema: str) -> DataFrame:
        return self._log.read(
            f"records/{OUTCOME}={outcome}", schema, self._log.committed()
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._load)

    def _load(self, listing_df: DataFrame, batch_id: int) -> None:
        def load_and_aggregate(batch: Batch) -> DataFrame:
            files = RdfFiles(
                listing_df, relative_to=self._folder, decompress=self._decompress
            )
            records_df = parse_crawl_records(files).withColumnRenamed("path", "source")
            is_valid = col("error").isNull()
            load_result = self._ROUTING.write(
                records_df, is_valid, f"{batch.folder}/records"
            )
            return load_result.statements.groupBy("syntax", "predicate").agg(
                count("*").alias("statements"), count_distinct("source").alias("files")
            )

        self._totals.upsert(batch_id, load_and_aggregate)


def _add_up(totals: DataFrame) -> DataFrame:
    """Sum the per-batch totals. Distinct counts are additive as each file is in exactly one batch."""
    return totals.groupBy("syntax", "predicate").agg(
        F.sum("statements").alias("statements"), F.sum("files").alias("files")
    )
