"""Traverse chains of arbitrary length, where each node has at most one successor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tripleframe.operators.joins import splittable_join
from tripleframe.storage import materialize, materialize_with_count, release


class Chains:
    """Pointer-doubling jump tables (1, 2, 4, ... links) that traverse n links in log n joins.

    ``links`` has the columns ``node`` and ``next``. Chains may merge. Nodes that lead into a cycle
    are detected during construction and excluded from all results. Results are materialized, so
    the object can be used as a context manager to release the jump tables.
    """

    def __init__(self, links: DataFrame):
        self._jumps: list[DataFrame] = []
        self._links, row_count = materialize_with_count(links)
        jump = self._links
        while row_count:
            joined = splittable_join(
                jump.toDF("node", "half"), jump.toDF("half", "next"), ["half"]
            )
            doubled, remaining = materialize_with_count(joined.drop("half"))
            # If doubling the jump length drops no rows, all remaining nodes lead into cycles.
            if remaining == row_count:
                release(doubled)
                break
            self._jumps.append(jump)
            jump, row_count = doubled, remaining
        self._endless = jump

    def __enter__(self) -> "Chains":
        return self

    def __exit__(self, *exc_info) -> None:
        release(self._endless, *self._jumps)

    def ends(self) -> DataFrame:
        """Return each linked ``node`` with the ``end`` of its chain."""
        ends = self._finite(self._links).select("node", col("node").alias("end"))
        for jump in reversed(self._jumps):
            joined = splittable_join(ends, jump.toDF("end", "next"), ["end"], "left")
            ends = joined.select("node", coalesce("next", "end").alias("end"))
        return materialize(ends)

    def walk(self, starts: DataFrame) -> DataFrame:
        """Expand each start row to one row per ``node`` in its chain, with 1-based ``position``."""
        passthrough_cols = starts.drop("node").columns
        visited = self._finite(starts).withColumn("position", lit(1))
        for level, jump in enumerate(self._jumps):
            stack_expr = f"stack(2, node, position, next, position + {2**level}) AS (node, position)"
            joined = splittable_join(visited, jump, ["node"], "left")
            visited = joined.selectExpr(*passthrough_cols, stack_expr).filter(
                "node IS NOT NULL"
            )
        return materialize(visited)

    def _finite(self, nodes: DataFrame) -> DataFrame:
        return nodes.join(self._endless, "node", "left_anti")
