"""Write statements as size-bounded N-Quads shards that can be bulk loaded independently.

Loaders scope blank nodes to a file, so all rows connected through blank nodes must be in the same
shard. These groups are computed as connected components, bin-packed, and shuffled into shards.
The remaining rows, usually the majority, are not shuffled: each task splits its partition into
equal shards, unless the partition is too small and is packed with the groups instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    substring_index,
    when,
    xxhash64,
)

from tripleframe.access import write_files
from tripleframe.functions.serialize import serialize_terms
from tripleframe.functions.terms import global_label, is_blank
from tripleframe.model import EXTENDED_COLUMNS, NODE_POSITIONS
from tripleframe.operators.joins import splittable_join, repartition_for_compute
from tripleframe.operators.traversal import connected_components
from tripleframe.storage import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Groups are bucketed so that no single task has to compute the running total over all of them.
_PACKING_BUCKETS = 4096
# monotonically_increasing_id() stores the row index in these low bits, and the partition ID above.
_POSITION_BITS = 33


def write_shards(
    statements: DataFrame, folder: str, max_lines: int = 10_000, is_stored: bool = False
) -> DataFrame:
    """Write all rows as shards in a new directory, and return a manifest of the shards.

    The input must include the kind columns and ``source``. Each blank node gets a unique label
    derived from its source and original label. A shard can only exceed ``max_lines`` if it holds a
    single group, and shards are at least half full on average, excluding the last one. The manifest
    has each ``shard``'s file name, its number of ``lines`` and its ``size`` in bytes.

    The input is scanned several times and its partitioning must be deterministic, so it is
    materialized first, unless ``is_stored`` indicates that it is read directly from a table.
    """
    if max_lines < 1:
        raise ValueError("A shard must have room for a line")

    def write() -> DataFrame:
        rows = (
            statements
            if is_stored
            else materialize(statements.select(*EXTENDED_COLUMNS))
        )
        written_files = write_files(_assign_lines_to_shards(rows, max_lines), folder)
        shard_name = substring_index("file", "/", -1).alias("shard")
        return written_files.select(shard_name, col("pieces").alias("lines"), "size")

    return materialize_with_cleanup(write)


def _assign_lines_to_shards(statements: DataFrame, max_lines: int) -> DataFrame:
    """Return each line's shard ``name`` and ``content``, with each shard's lines contiguous."""
    has_blank = is_blank(*NODE_POSITIONS)
    ground_rows = (
        statements.filter(~has_blank)
        .withColumn("serial", monotonically_increasing_id())
        .withColumn("node", shiftright("serial", _POSITION_BITS))
    )
    # One row per partition. Undersized partitions are packed as groups, using their ID as the node.
    partition_counts = materialize(
        ground_rows.groupBy("node").agg(count("*").alias("lines"))
    )
    is_large_partition = col("lines") > max_lines // 2
    num_shards = ceil(col("lines") / max_lines)
    shard_index = call_function(
        "div", col("serial") % 2**_POSITION_BITS * num_shards, col("lines")
    )
    unshuffled_lines = ground_rows.join(
        broadcast(partition_counts.filter(is_large_partition)), "node"
    ).select(
        format_string("part-%05d-%05d.nq", "node", shard_index).alias("name"),
        _nquads_line(),
    )

    blank_node_rows = statements.filter(has_blank).withColumns(_blank_node_columns())
    edges = blank_node_rows.select(
        col("node").alias("start"), explode("nodes").alias("end")
    )
    small_partition_rows = ground_rows.join(
        broadcast(partition_counts.filter(~is_large_partition)), "node"
    )
    lines_to_pack = blank_node_rows.select("node", _nquads_line()).union(
        small_partition_rows.select("node", _nquads_line())
    )
    node_shards = _assign_nodes_to_shards(
        lines_to_pack, connected_components(edges.filter("start <> end")), max_lines
    )
    packed_lines = splittable_join(lines_to_pack, node_shards, ["node"]).select(
        "name", "content"
    )
    return unshuffled_lines.union(
        repartition_for_compute(packed_lines, "name").sortWithinPartitions("name")
    )


def _blank_node_columns() -> dict[str, Column]:
    """Return columns for a row's new blank node labels, hashed IDs (``nodes``) and first ``node``.

    Numeric IDs keep rows narrow when computing connected components. Hash collisions are harmless:
    the colliding nodes just share a shard.
    """
    labels, node_ids = {}, []
    for position in NODE_POSITIONS:
        labels[position] = coalesce(
            when(is_blank(position), global_label(position)), position
        )
        node_ids.append(when(is_blank(position), xxhash64("source", position)))
    return labels | {"nodes": array(*node_ids), "node": coalesce(*node_ids)}


def _nquads_line() -> Column:
    return concat_ws(" ", *serialize_terms(), lit(".\n")).alias("content")


def _assign_nodes_to_shards(
    rows: DataFrame, components: DataFrame, max_lines: int
) -> DataFrame:
    node_counts = rows.groupBy("node").agg(count("*").alias("lines"))
    with_components = node_counts.join(components, "node", "left")
    members = materialize(
        with_components.selectExpr("node", "lines", "coalesce(smallest, node) AS group")
    )
    groups = members.groupBy("group").agg(F.sum("lines").alias("lines"))
    assignments = splittable_join(members, _pack_groups(groups, max_lines), ["group"])
    return materialize(assignments.select("node", "name"))


def _pack_groups(groups: DataFrame, max_lines: int) -> DataFrame:
    """Assign a shard ``name`` to each ``group``. Groups over half a shard get a dedicated shard.

    Smaller groups get start offsets from a running total of their sizes, and each shard takes the
    groups that start within its offset range. The range is just narrow enough for the largest of
    these groups to fit even if it starts at the last offset.
    """
    line_count = col("lines")
    is_small = col("lines") <= max_lines // 2
    groups, (max_small_size,) = materialize_with_metrics(
        groups, F.max(when(is_small, line_count))
    )
    small_groups = groups.filter(is_small).withColumn(
        "lane", pmod("group", lit(_PACKING_BUCKETS))
    )
    bucket_totals = small_groups.groupBy("lane").agg(F.sum(line_count).alias("lines"))
    bucket_offset = (
        F.sum(line_count).over(Window.partitionBy(lit(0)).orderBy("lane")) - line_count
    )
    offset_in_bucket = (
        F.sum(line_count).over(Window.partitionBy("lane").orderBy("group")) - line_count
    )
    range_width = lit(max_lines + 1 - (max_small_size or 1))
    shard_index = call_function(
        "div", col("lane_start") + offset_in_bucket, range_width
    )
    shared_shards = small_groups.join(
        bucket_totals.select("lane", bucket_offset.alias("lane_start")), "lane"
    ).select("group", format_string("groups-%08d.nq", shard_index).alias("name"))
    dedicated_shards = groups.filter(~is_small).select(
        "group", format_string("group-%016x.nq", "group")
    )
    return shared_shards.union(dedicated_shards)
