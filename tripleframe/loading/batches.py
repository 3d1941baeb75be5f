"""Crash-safe, append-only Parquet tables with atomic batch commits.

Each batch attempt writes to a new directory under ``data/`` and then creates an empty marker file
of the same name under ``commits/``. Readers only read committed batches, so they see all of a
batch's tables or none, and never an interrupted attempt. Only one writer may run at a time.
Committed data is immutable.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripleframe.storage import create_marker, names_in, temporary_folder

_DELTA = "delta"
_SNAPSHOT = "snapshot"


class Batch(NamedTuple):
    name: str
    folder: str

    @property
    def number(self) -> int:
        return int(self.name.split("-")[0])

    @property
    def is_snapshot(self) -> bool:
        """Whether this batch contains the full state, so that earlier batches can be skipped."""
        return self.name.split("-")[1] == _SNAPSHOT

    def write(
        self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Write one of the batch's tables and return a DataFrame over the written files."""
        path = f"{self.folder}/{table}"
        df.write.partitionBy(*partition_by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        # Committed batches are immutable, so directory existence checks can be cached.
        self._is_written = cache(lambda folder: bool(names_in(spark, folder)))

    def begin(self, number: int, snapshot: bool = False) -> Batch:
        return self._batch(
            f"{_format_batch_label(number, snapshot)}-{uuid.uuid4().hex}"
        )

    def commit(self, batch: Batch) -> None:
        create_marker(self._spark, f"{self._root}/commits/{batch.name}")

    @contextmanager
    def next_snapshot(self) -> Iterator[Batch]:
        """Yield a new snapshot batch. Commit it on success, or delete its directory on failure."""
        label = _format_batch_label(self.last_number() + 1, snapshot=True)
        data_dir = f"{self._root}/data"
        with temporary_folder(
            self._spark, label, data_dir, keep_on_success=True
        ) as folder:
            yield (batch := self._batch(folder.removeprefix(f"{data_dir}/")))
        self.commit(batch)

    def committed(self) -> list[Batch]:
        return [
            self._batch(name) for name in names_in(self._spark, f"{self._root}/commits")
        ]

    def last_number(self) -> int:
        """Return the number of the last committed batch, or -1 if there is none."""
        return max((batch.number for batch in self.committed()), default=-1)

    def current(self) -> list[Batch]:
        """Return the latest snapshot and all subsequent batches."""
        batches = self.committed()
        snapshot_indices = [
            index for index, batch in enumerate(batches) if batch.is_snapshot
        ]
        return batches[max(snapshot_indices, default=0) :]

    def read(self, table: str, schema: str, batches: list[Batch]) -> DataFrame:
        """Read a table or partition directory from the committed ``batches`` that contain it."""
        folders = [f"{batch.folder}/{table}" for batch in batches]
        existing_folders = list(filter(self._is_written, folders))
        if not existing_folders:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*existing_folders)

    def _batch(self, name: str) -> Batch:
        return Batch(name, f"{self._root}/data/{name}")


def _format_batch_label(number: int, snapshot: bool) -> str:
    return f"{number:012}-{_SNAPSHOT if snapshot else _DELTA}"
