"""Streaming jobs over RDF dump lines. Lines are parsed leniently, as in ``load_dumps``."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, split_part, try_divide
from pyspark.sql.streaming import DataStreamWriter

from tripleframe.functions.terms import blank_scope, fingerprint
from tripleframe.loading.batches import BatchLog
from tripleframe.loading.folders import parse_statement_lines, is_loadable_line
from tripleframe.loading.quarantine import OUTCOME, LoadResult, RoutingColumns
from tripleframe.model import STATEMENT_COLUMNS, TERM_COLUMNS, string_schema
from tripleframe.sources.lines import BAD_SYNTAX, EMPTY, line_statements, parse_lines
from tripleframe.streaming.job import MergeOnReadTable, StreamJob

DUMP_LINE_SCHEMA = "path string, line_no long, line string, landed_at timestamp_ntz"


class DumpLoader(StreamJob):
    """Append parsed statements to a table and quarantine invalid lines, using a single file sink."""

    _ROUTING = RoutingColumns(
        ("source", "line_no", *TERM_COLUMNS), ("source", "line_no", "line")
    )

    def tables(self) -> LoadResult:
        schema = (
            f"line_no long, {string_schema('source', *TERM_COLUMNS, 'line', OUTCOME)}"
        )
        return self._ROUTING.split(
            self.spark.read.schema(schema).parquet(f"{self.root}/table")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        routed_df = self._ROUTING.route(
            parse_statement_lines(stream_df), is_loadable_line()
        )
        writer = routed_df.writeStream.format("parquet").partitionBy(OUTCOME)
        return writer.option("path", f"{self.root}/table")


class StatementDeduplicator(StreamJob):
    """Deduplicate statements across the stream and append them to a table.

    The state store holds one 32-byte fingerprint per statement. State never expires, so it is kept
    in RocksDB rather than on the heap.
    """

    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    _COLUMNS = (*STATEMENT_COLUMNS, "object_kind", "scope")

    def statements(self) -> DataFrame:
        return self.spark.read.schema(string_schema(*self._COLUMNS)).parquet(
            f"{self.root}/table"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        statements_df = (
            line_statements(stream_df, strict_parsing=False)
            .withColumnRenamed("path", "source")
            .withColumn("scope", blank_scope("graph", "subject", "object"))
            .select(*self._COLUMNS, fingerprint(*self._COLUMNS).alias("identity"))
        )
        return (
            statements_df.mapInArrow(_drop_local_duplicates, statements_df.schema)
            .dropDuplicates(["identity"])
            .drop("identity")
            .writeStream.format("parquet")
            .option("path", f"{self.root}/table")
        )


def _drop_local_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since streaming ``dropDuplicates`` has no map-side combine."""
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["identity"]), batch["identity"]))


class ErrorRateMonitor(StreamJob):
    """Maintain counts of loaded, skipped and rejected lines per publisher and arrival hour."""

    _KEY = ("publisher", "hour_start")
    _COUNTS = ("loaded", "skipped", "rejected")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = "publisher string, hour_start timestamp_ntz, " + ", ".join(
            f"{name} long" for name in self._COUNTS
        )
        self._hours = MergeOnReadTable(
            BatchLog(spark, root), "hours", schema, self._add_up
        )

    def rates(self) -> DataFrame:
        reject_rate = try_divide("rejected", col("loaded") + col("rejected"))
        return self._hours.read().withColumn("reject_rate", reject_rate)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Unlike date_trunc, this does not depend on the session time zone.
        hour = expr(
            "timestampadd(HOUR, hour(landed_at), CAST(date(landed_at) AS timestamp_ntz))"
        )
        counts_df = parse_lines(stream_df).select(
            split_part("path", lit("/"), lit(2)).alias("publisher"),
            hour.alias("hour_start"),
            is_loadable_line().cast("long").alias("loaded"),
            (col("verdict") == EMPTY).cast("long").alias("skipped"),
            (col("verdict") == BAD_SYNTAX).cast("long").alias("rejected"),
        )
        return counts_df.writeStream.foreachBatch(self._add_batch)

    def _add_batch(self, counts_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch_id, lambda batch: self._add_up(counts_df))

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*self._KEY).agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )
