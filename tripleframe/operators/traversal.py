"""Graph algorithms over an edge DataFrame with the columns ``start`` and ``end``.

Each iteration is written to shared storage, so losing an executor costs at most one iteration.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tripleframe.operators.joins import splittable_join
from tripleframe.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    scratch_folder,
    temporary_folder,
)

_MAX_PATHS_PER_NODE = 64


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    return _add_reverse_edges(edges.filter("start <> end")).distinct()


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Pair each ``start`` with every other node it reaches, and the shortest distance in ``hops``.

    Uses path doubling: each iteration extends only the longest known paths by all known paths.
    Depth d therefore takes log d iterations, and in a tree no pair is derived twice.
    """
    direct_paths = (
        edges.filter("start <> end").selectExpr("start", "end", "1 AS hops").distinct()
    )
    paths, (max_hops,) = materialize_with_metrics(direct_paths, F.max("hops"))
    hop_limit = 1
    while max_hops == hop_limit:
        prefixes = paths.filter(col("hops") == hop_limit).toDF(
            "start", "middle", "before"
        )
        extended = (
            splittable_join(
                prefixes, paths.withColumnRenamed("start", "middle"), ["middle"]
            )
            .filter("start <> end")
            .selectExpr("start", "end", "before + hops AS hops")
        )
        shortest = (
            paths.union(extended)
            .groupBy("start", "end")
            .agg(F.min("hops").alias("hops"))
        )
        next_paths, (max_hops,) = materialize_with_metrics(shortest, F.max("hops"))
        release(paths)
        paths, hop_limit = next_paths, 2 * hop_limit
    return paths


def find_reachable_nodes(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the (``origin``, ``node``) seeds, plus all nodes reachable from them, per origin.

    Once all nodes within k hops of the seeds are known, jumps of exactly k hops reach the rest. The
    jump length therefore doubles each iteration, unless high-degree nodes make that too expensive.
    """
    key = ["origin", "node"]
    visited, new_count = materialize_with_count(
        seeds.selectExpr(*key, "true AS is_new").distinct()
    )
    frontier, jump_edges, to_release = visited, edges, []
    while new_count:
        expanded = splittable_join(
            frontier.withColumnRenamed("node", "start"), jump_edges, ["start"]
        )
        reached = expanded.selectExpr("origin", "end", "true")
        combined = visited.withColumn("is_new", lit(False)).union(reached)
        next_visited, (new_count,) = materialize_with_metrics(
            combined.groupBy(*key).agg(bool_and("is_new").alias("is_new")),
            count_if("is_new"),
        )
        release(visited)
        # Once doubling is skipped, the jump edges never change, so there is no need to check again.
        can_double = frontier is visited
        visited = next_visited
        frontier = next_visited.filter("is_new")
        if new_count and can_double and _is_path_doubling_cheap(jump_edges):
            join_sides = [
                jump_edges.withColumnRenamed(column, "middle")
                for column in ("end", "start")
            ]
            doubled = splittable_join(*join_sides, ["middle"]).drop("middle").distinct()
            frontier, jump_edges = visited, materialize(doubled)
            release(*to_release)
            to_release = [jump_edges]
    release(*to_release)
    return visited.select(*key)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``smallest`` node and the ``size`` of its connected component.

    Each iteration contracts every node into its minimum neighbour, alternating between name order
    and hash order. Hash order halves even a long chain (Bögeholz, Brand and Todor, 2020). Name
    order collapses a star in one step, and each task contracts its own edges to stars before the
    shuffle.
    """
    remaining, edge_count = materialize_with_count(_contract_to_stars(edges))
    mappings = []
    while edge_count:
        mappings.append(
            materialize(_select_representatives(remaining, seed=len(mappings)))
        )
        contracted = _relabel(
            _relabel(remaining, "start", mappings[-1]), "end", mappings[-1]
        )
        previous = remaining
        remaining, edge_count = materialize_with_count(
            _contract_to_stars(contracted.distinct())
        )
        release(previous)

    nodes = edges.select(explode(array("start", "end")).alias("node")).distinct()
    steps = [nodes.withColumn("leader", col("node")), *mappings]
    members = materialize(
        reduce(lambda acc, step: _relabel(step, "leader", acc), steps[::-1])
    )
    release(remaining, *mappings)
    components = members.groupBy("leader").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return splittable_join(members, components, ["leader"]).drop("leader")


def distances_from_hub(edges: DataFrame, edges_per_shard: int = 2_000_000) -> DataFrame:
    """Run a breadth-first search of the undirected graph from its highest-degree node.

    Degree ties are broken by the smallest node. Returns each reachable ``node`` with its distance
    in ``hops`` and ``via``, its smallest neighbour in the previous level. The edges are sharded
    once by ``start``, so each hop reads only the shards that contain its frontier.
    """
    spark = edges.sparkSession
    undirected, edge_count = materialize_with_count(to_undirected(edges))
    hub = undirected.groupBy("start").count().orderBy(desc("count"), "start").limit(1)
    level = hub.select("start", lit(None).cast(hub.schema["start"].dataType)).toDF(
        "node", "via"
    )
    levels_path = scratch_folder(spark, "levels")
    reader = spark.read.schema(level.schema)

    def shard_id(column: str) -> Column:
        return pmod(F.hash(column), lit(edge_count // edges_per_shard + 1))

    with temporary_folder(spark, "edges") as edges_path:
        sharded = undirected.withColumn("shard", shard_id("start")).hint(
            "rebalance", "shard"
        )
        sharded.write.partitionBy("shard").parquet(edges_path)
        adjacency = spark.read.schema(sharded.schema).parquet(edges_path)
        for hops in itertools.count():
            observation = Observation()
            observed = level.observe(
                observation, collect_set(shard_id("node")).alias("shards")
            )
            observed.write.parquet(f"{levels_path}/hops={hops}")
            if not (shards := list(observation.get["shards"])):
                break
            # An undirected edge cannot skip a level, so only the last two levels can be revisited.
            recent_paths = [
                f"{levels_path}/hops={n}" for n in range(max(hops - 1, 0), hops + 1)
            ]
            frontier = reader.parquet(recent_paths[-1]).selectExpr("node AS start")
            shard_edges = adjacency.filter(col("shard").isin(shards))
            expanded = splittable_join(shard_edges, frontier, ["start"])
            reached = expanded.groupBy(col("end").alias("node")).agg(
                F.min("start").alias("via")
            )
            level = reached.join(reader.parquet(*recent_paths), "node", "left_anti")
    release(undirected)
    levels = spark.read.schema(f"{level.schema.toDDL()}, hops int").parquet(levels_path)
    return levels.select("node", "hops", "via")


def _is_path_doubling_cheap(edges: DataFrame) -> bool:
    """Check that the average number of two-hop paths through a node is within the limit."""
    return (
        edges.selectExpr(
            "stack(2, start, 1D, 0D, end, 0D, 1D) AS (node, outgoing, incoming)"
        )
        .groupBy("node")
        .agg((F.sum("outgoing") * F.sum("incoming")).alias("paths"))
        .agg(avg("paths") <= _MAX_PATHS_PER_NODE)
        .first()[0]
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the minimum of itself and its neighbours, by hash if ``seed`` is odd."""

    def sort_key(column: str) -> Column:
        rank = xxhash64(lit(seed), column) if seed % 2 else lit(0)
        return struct(rank.alias("rank"), col(column).alias("node"))

    leader = F.min(least(sort_key("start"), sort_key("end")))["node"]
    return _add_reverse_edges(edges).groupBy("start").agg(leader).toDF("node", "leader")


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, start, end, end, start) AS (start, end)")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.select("start", "end").filter("start <> end")
    return non_loop_edges.mapInArrow(_contract_batches_to_stars, non_loop_edges.schema)


def _contract_batches_to_stars(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with one from each node to the minimum of its local component."""
    for batch in batches:
        nodes = pc.unique(pa.chunked_array(batch.columns)).sort()
        starts, ends = (
            pc.index_in(column, nodes).to_numpy() for column in batch.columns
        )
        roots = np.arange(len(nodes))
        while (roots[starts] != roots[ends]).any():
            lower, higher = np.sort([roots[starts], roots[ends]], axis=0)
            np.minimum.at(roots, higher, lower)
            while (roots != roots[roots]).any():
                roots = roots[roots]
        stars = pa.record_batch({"start": nodes, "end": nodes.take(roots)})
        yield stars.filter(roots != np.arange(len(nodes)))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative in ``mapping``, if it has one."""
    joined = splittable_join(df, mapping.toDF(column, "_new"), [column], "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)
