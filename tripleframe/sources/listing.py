"""List the files matching a glob pattern into a DataFrame, running on the executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or a dot. This
listing includes every file. Files that a reader excludes are tagged with a reason instead.
"""

import re
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, substr, when

from tripleframe.access import walk
from tripleframe.operators.joins import repartition_for_compute
from tripleframe.storage import (
    materialize,
    materialize_with_metrics,
    names_in,
    select_materialized_columns,
    qualify_path,
    release,
)

LISTING_SCHEMA = "file string, size long"
ENTRIES_PER_TASK = 100_000

# Reasons for excluding a file.
MARKER = "marker"
CHECKSUM = "checksum"
UNCOMMITTED = "uncommitted"

_SINK_LOG = "_spark_metadata"
_JOB_MARKERS = rf"/(?:_SUCCESS|_(?:started|committed)_\d+)\z|/{_SINK_LOG}/"
_WORK_IN_PROGRESS = r"/(?:_temporary|\.spark-staging)(?:-[^/]*)?/|\._COPYING_\z"
_ALTERNATIVES = re.compile(r"(?<!\\)\{([^{}]*)\}")


def list_files(
    spark: SparkSession, pattern: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Return a materialized DataFrame with the full path (``file``) and ``size`` of matching files.

    Patterns support ``*``, ``?``, ``[a-z]`` and ``{a,b}``, and directories are listed recursively.
    Tasks stream entries, however large the directory. After ``entries_per_task`` entries, a task
    defers further directories to the next pass, which redistributes them across tasks.
    """
    uri_match = re.fullmatch(
        r"([^/]*(?://[^/]*)?)/?(.*)", qualify_path(spark, pattern), re.DOTALL
    )
    globs = sorted(set(_expand_braces(uri_match[2])))
    directories = spark.range(1, numPartitions=1).select(
        lit(uri_match[1]).alias("file"), explode(lit(globs)).alias("pattern")
    )
    pass_dfs, unvisited = [], True
    while unvisited:
        entries = walk(directories, entries_per_task)
        materialized_df, (unvisited,) = materialize_with_metrics(
            entries, count("pattern")
        )
        directories = repartition_for_compute(
            materialized_df.dropna(subset="pattern"), "file"
        )
        pass_dfs.append(materialized_df)
    if len(pass_dfs) == len(globs) == 1:
        return select_materialized_columns(materialized_df, "file", "size")
    files = reduce(DataFrame.union, pass_dfs).filter("pattern IS NULL").drop("pattern")
    listing = materialize(files.distinct() if len(globs) > 1 else files)
    release(*pass_dfs)
    return listing


def list_data_files(
    spark: SparkSession, pattern: str, committed_only: bool = False
) -> DataFrame:
    """Return :func:`list_files` with a ``left_out`` column: the exclusion reason, or null.

    An empty ``_SUCCESS`` is a ``marker`` and a ``.NAME.crc`` is a ``checksum``; neither holds data.
    Use ``committed_only`` only for Spark job output. It also excludes all job markers and logs, and
    tags files as ``uncommitted`` if they are in a staging directory or missing from a streaming
    sink's log.
    """
    pattern = qualify_path(spark, pattern)
    file = col("file")
    files = list_files(spark, pattern)
    # Ignore the pattern's literal prefix, so explicitly named path segments never exclude a file.
    relative_path = substr(
        file, lit(len(re.match(r"[^*?\[{\\]*(?=/)", f"{pattern}/")[0]) + 1)
    )
    reason = when(relative_path.rlike(r"/\.[^/]+\.crc\z"), CHECKSUM)
    if not committed_only:
        is_marker = relative_path.endswith("/_SUCCESS") & (col("size") == 0)
        return files.withColumn("left_out", reason.when(is_marker, MARKER))
    is_uncommitted = relative_path.rlike(_WORK_IN_PROGRESS)
    if names_in(spark, f"{pattern}/{_SINK_LOG}"):
        committed_files = spark.read.format("binaryFile").load(pattern).select("path")
        files = files.join(committed_files, file == col("path"), "left")
        is_uncommitted = col("path").isNull()
    reason = reason.when(relative_path.rlike(_JOB_MARKERS), MARKER).when(
        is_uncommitted, UNCOMMITTED
    )
    return files.select("file", "size", reason.alias("left_out"))


def _expand_braces(pattern: str) -> Iterator[str]:
    if (match := _ALTERNATIVES.search(pattern)) is None:
        yield pattern
    else:
        for alternative in match[1].split(","):
            yield from _expand_braces(
                pattern[: match.start()] + alternative + pattern[match.end() :]
            )
