"""Base class and merge-on-read table shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripleframe.loading.batches import Batch, BatchLog
from tripleframe.session import default_settings, many_files_settings


class StreamJob(ABC):
    # Default session settings applied when the job starts. User settings take precedence.
    settings: dict[str, str] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job with the given ``trigger`` options, e.g. ``availableNow=True``."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        with default_settings(
            self.spark, many_files_settings(self.spark) | self.settings
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        # A file source lists files using the caller's session, not the query's cloned session.
        with default_settings(self.spark, many_files_settings(self.spark)):
            self.start(stream_df, availableNow=True).awaitTermination()

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...


class MergeOnReadTable:
    """A keyed table that is updated by appending each batch's rows and merging on read.

    Write cost therefore depends only on the batch size. Once ``max_batches`` have accumulated, the
    next batch compacts them into a single snapshot, which bounds read cost.
    """

    def __init__(
        self,
        log: BatchLog,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_batches: int = 16,
    ):
        self._log = log
        self._name = name
        self._schema = schema
        self._merge = merge
        self._max_batches = max_batches

    def upsert(
        self, batch_id: int, build_updates: Callable[[Batch], DataFrame]
    ) -> None:
        """Upsert the rows from ``build_updates``; anything it writes to the batch commits with them.

        Batches already committed before a restart are skipped, so replays are idempotent.
        """
        if batch_id <= self._log.last_number():
            return
        batch = self._log.begin(
            batch_id, snapshot=len(self._log.current()) >= self._max_batches
        )
        batch_df = build_updates(batch)
        if batch.is_snapshot:
            batch_df = self._merge(self._stored().unionByName(batch_df))
        batch.write(self._name, batch_df)
        self._log.commit(batch)

    def read(self) -> DataFrame:
        return self._merge(self._stored())

    def _stored(self) -> DataFrame:
        return self._log.read(self._name, self._schema, self._log.current())
