"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("tripleframe")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any keys that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless the user has set a size.

    Each task holds several off-heap copies of a batch, and idle workers do not release the memory.
    The setting cannot be reverted, because Spark only reads it when a DataFrame is executed.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def many_files_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for directories with a large number of small files.

    By default Spark starts one listing task per file and packs only 32 files into each read task,
    which would also produce one tiny output file for every 32 input files.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        "spark.sql.files.openCostInBytes": "128k",
    }
