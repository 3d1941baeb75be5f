"""Shared storage utilities: scratch folders, DataFrame checkpoints and small file operations.

Paths are resolved with the session's Hadoop configuration, so any file system Spark can access works.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripleframe.errors import TripleframeError
from tripleframe.session import default_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are not read again after a checkpoint is written, so Spark can delete them right away.
_CHECKPOINT_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CHECKPOINT_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

# Folders created by materialize in this process. Only these can be released.
_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Checkpoints that this thread's innermost materialize_with_cleanup call will release.
_intermediate_checkpoints: ContextVar[list[DataFrame]] = ContextVar("passing_steps")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession,
    label: str,
    parent: str | None = None,
    keep_on_success: bool = False,
) -> Iterator[str]:
    """Yield a unique folder path under ``parent`` or the scratch root, and delete it on exit.

    With ``keep_on_success``, the folder is deleted only if the block raises.
    """
    folder = f"{parent or _get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    (fs, hadoop_path), keep_folder = _get_filesystem_and_path(spark, folder), False
    try:
        yield folder
        keep_folder = keep_on_success
    finally:
        if not keep_folder:
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Checkpoint ``df`` as Parquet in shared storage and return a DataFrame that reads it back.

    The result survives executor loss, has no lineage, and has accurate size statistics for planning
    broadcast joins. It belongs to the ``reader`` session, which defaults to the session of ``df``.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "step")
    with default_settings(spark, _CHECKPOINT_WRITE_SETTINGS):
        df.write.options(**_CHECKPOINT_WRITE_OPTIONS).parquet(folder)
    return _track_materialized(
        (reader or spark).read.schema(df.schema).parquet(folder), folder
    )


def materialize_with_cleanup(
    build_df: Callable[..., DataFrame], *args: Any
) -> DataFrame:
    """Materialize ``build_df(*args)`` and release its intermediate checkpoints, even on failure."""
    checkpoints: list[DataFrame] = []
    token = _intermediate_checkpoints.set(checkpoints)
    try:
        result_df = materialize(build_df(*args))
        folder = _checkpoint_folders.pop(result_df)
    finally:
        _intermediate_checkpoints.reset(token)
        release(*checkpoints)
    return _track_materialized(result_df, folder)


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames no longer in use. Other DataFrames are ignored."""
    for df in dfs:
        if (folder := _checkpoint_folders.pop(df, None)) is not None:
            fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, folder)
            fs.delete(hadoop_path, True)


def select_materialized_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns from a materialized DataFrame. Releasing the result deletes the checkpoint."""
    return _track_materialized(df.select(*columns), _checkpoint_folders.pop(df))


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Materialize ``df`` and compute the aggregate expressions ``metrics`` in the same job."""
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in named_metrics.items())
    )
    materialized_df = materialize(observed_df)
    values = observation.get
    return materialized_df, [values[name] for name in named_metrics]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same job."""
    materialized_df, (count,) = materialize_with_metrics(df, F.count("*"))
    return materialized_df, count


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet with the given save ``mode``, and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualify_path(spark: SparkSession, path: str, as_uri: bool = False) -> str:
    """Return the fully qualified path, as in the ``source`` column; ``as_uri`` percent-encodes it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return (qualified_path.toUri() if as_uri else qualified_path).toString()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_small_file(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a configuration file, or ``None`` if there is no such file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic on both file systems and object stores."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def _track_materialized(df: DataFrame, folder: str) -> DataFrame:
    _checkpoint_folders[df] = folder
    _intermediate_checkpoints.get([]).append(df)
    return df


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _get_scratch_root(spark: SparkSession) -> str:
    return f"{_shared_root(spark)}/tripleframe-{spark.sparkContext.applicationId}"


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is not None:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise TripleframeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    # In local mode all tasks run on this machine, so they share its temp directory.
    return tempfile.gettempdir()
