"""Read line-based files as input splits in the JVM and assign line numbers.

A line's number depends on the line counts of all preceding splits. Separate tasks compute those
counts, either before the read or after it fails, so no task ever reads beyond its own splits.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    raise_error,
    zeroifnull,
)

from tripleframe.access import failure_message, read_line_chunks
from tripleframe.syntaxes import SPLITTABLE_CODEC


def read_lines(
    files: DataFrame, split_bytes: int, tasks: int, tolerant: bool, count_ahead: bool
) -> DataFrame:
    """Read the listed files into rows of ``path``, ``syntax``, ``line_no`` and ``line``.

    Without ``count_ahead``, ``line_no`` is null outside each file's first split. Every row also has
    ``split_start``, the split's byte offset, and ``split_line``, the line number within the split.
    Uncompressed and bzip2 files are split; any other file is read by a single task. If
    ``tolerant``, an unreadable file ends with a null line instead of failing the job. A
    ``file_size`` column is passed through if present.
    """
    extra_columns = ["file_size"] if "file_size" in files.columns else []
    splits = _generate_splits(files, split_bytes)
    if count_ahead:
        has_next_split = col("end") < col("size")
        line_counts = _counted(
            splits.filter(has_next_split), splits.columns, tasks
        ).unionByName(
            splits.filter(col("end").isNull() | ~has_next_split),
            allowMissingColumns=True,
        )
        file_window = Window.partitionBy("file").orderBy("start")
        line_offset = F.sum("lines").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        splits = line_counts.withColumn("before", zeroifnull(line_offset)).drop("lines")
    else:
        splits = splits.withColumn("before", expr("if(start = 0, 0L, NULL)"))
    on_read_error = array(lit(None)) if tolerant else raise_error(failure_message())
    return (
        read_line_chunks(splits.repartition(tasks))
        .select(
            "*", posexplode(coalesce("content", on_read_error)).alias("place", "bytes")
        )
        .selectExpr(
            "path",
            "syntax",
            "before + position + place + 1 AS line_no",
            "string(bytes) AS line",
            "start AS split_start",
            "position + place + 1 AS split_line",
            *extra_columns,
        )
    )


def resolve_line_numbers(
    locations: DataFrame, split_bytes: int, tasks: int
) -> DataFrame:
    """Add the absolute ``line_no`` from ``file``, ``codec``, ``split_start`` and ``split_line``.

    Only the bytes before each ``split_start`` are read, in splits of ``split_bytes``.
    """
    start_expr = f"explode(sequence(0L, split_start - 1, {split_bytes})) AS start"
    end_expr = f"least(start + {split_bytes}, split_start) AS end"
    has_preceding_splits = expr("(split_start > 0) IS TRUE")
    preceding_splits = (
        locations.filter(has_preceding_splits)
        .selectExpr("*", start_expr)
        .selectExpr("*", end_expr)
    )
    line_counts = _counted(preceding_splits, locations.columns, tasks)
    combined = line_counts.union(
        locations.filter(~has_preceding_splits).selectExpr("*", "0L")
    )
    return combined.selectExpr(*locations.columns, "lines + split_line AS line_no")


def _generate_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    should_split = (
        f"size > {split_bytes} AND (codec IS NULL OR codec = '{SPLITTABLE_CODEC}')"
    )
    start_expr = (
        f"explode(sequence(0, if({should_split}, size - 1, 0), {split_bytes})) AS start"
    )
    end_expr = f"if({should_split}, least(start + {split_bytes}, size), NULL) AS end"
    return files.selectExpr("*", start_expr).selectExpr("*", end_expr)


def _counted(splits: DataFrame, by: list[str], tasks: int) -> DataFrame:
    line_count = zeroifnull(F.sum(array_size("content"))).alias("lines")
    return read_line_chunks(splits.repartition(tasks)).groupBy(*by).agg(line_count)
