"""Assign row numbers without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tripleframe.storage import materialize


def add_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each non-null ``key``.

    Equivalent to ``row_number``, but scales to groups of any size. Range partitioning splits large
    groups across partitions, and the window runs only over the per-partition row counts.
    """
    sorted_df = materialize(
        df.orderBy(key, *order_by).withColumns(
            {"_piece": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("size").over(Window.partitionBy(key).orderBy("_piece"))
    offsets = (
        sorted_df.groupBy(key, "_piece")
        .agg(count("*").alias("size"), F.max("_serial").alias("last"))
        .select(key, "_piece", (running_count - col("last")).alias("_shift"))
    )
    row_number = (col("_serial") + col("_shift")).alias(output_col)
    return sorted_df.join(offsets, [key, "_piece"]).select(*df.columns, row_number)
