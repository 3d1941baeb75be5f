"""Maintain the current state of each statement in a streaming patch feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripleframe.loading.batches import Batch, BatchLog
from tripleframe.loading.patches import PATCH_KEY, get_latest_patches, route_patches
from tripleframe.loading.quarantine import OUTCOME, QUARANTINED
from tripleframe.model import string_schema
from tripleframe.streaming.job import MergeOnReadTable, StreamJob

PATCH_SCHEMA = "patch_id long, op string, line string, changed_at timestamp_ntz"
_STATE_SCHEMA = f"{string_schema(*PATCH_KEY)}, present boolean, patch_id long, changed_at timestamp_ntz"


class PatchTracker(StreamJob):
    """Track the latest patch for each statement.

    Deletes are kept as tombstones, so an older patch that arrives late cannot override them.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._log = BatchLog(spark, root)
        self._state = MergeOnReadTable(
            self._log, "state", _STATE_SCHEMA, get_latest_patches
        )

    def state(self) -> DataFrame:
        """Return each statement's ``present`` flag and the patch that last set it."""
        return self._state.read()

    def quarantine(self) -> DataFrame:
        table = f"patches/{OUTCOME}={QUARANTINED}"
        return self._log.read(
            table, f"{PATCH_SCHEMA}, reason string", self._log.committed()
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def _apply(self, patches_df: DataFrame, batch_id: int) -> None:
        def build_updates(batch: Batch) -> DataFrame:
            return get_latest_patches(
                route_patches(patches_df, f"{batch.folder}/patches").statements
            )

        self._state.upsert(batch_id, build_updates)
