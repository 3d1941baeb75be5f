"""Exact k-means over zone maps.

The vectors are shuffled once into Hilbert-ordered blocks in shared storage. Each iteration scans
the blocks, prunes centroids by each block's bounding box, and compares its vectors with the rest.
Only per-task partial sums are shuffled, and only the centroids are collected to the driver. All
arithmetic is on integers, so the result never depends on partitioning or on retries.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    expr,
    floor,
    forall,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from tripleframe.llm.words import to_list_array
from tripleframe.llm.zone_maps import Grid, unpack_blocks, build_blocks
from tripleframe.storage import materialize, release


class ClusteringResult(NamedTuple):
    """The k-means output, as two materialized DataFrames.

    members: each vector's ``vec_id``, its ``cluster`` and its squared ``distance`` to the centroid.
    clusters: each ``cluster`` with its ``centroid``, its ``size`` and its ``inertia``, which is the
        sum of its members' squared distances.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    embeddings: DataFrame,
    clusters: int,
    dimensions: int,
    rounds: int = 10,
    scale: float = 1024,
    seed: int = 0,
    block_size: int = 64,
) -> ClusteringResult:
    """Run k-means on the ``embedding`` column, quantized to the integers ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and sets
    each centroid to the floor of its vectors' mean. An empty cluster keeps its centroid.
    ``block_size`` does not affect the result.

    A vector is dropped if it is null, has a null or non-finite component, or its length is not
    ``dimensions``. Duplicate rows count separately. During initialization, rows that share a
    ``vec_id`` are ordered by their components, and null ids sort last. Fewer vectors than
    ``clusters`` yield fewer clusters, and empty input yields none. Other columns are ignored.
    Raises ``ValueError`` if squared distances could overflow 64 bits.
    """
    if min(clusters, dimensions, block_size) < 1:
        raise ValueError("The clusters, dimensions and block size must be at least 1")
    vectors = materialize(_quantize(embeddings, dimensions, scale))
    try:
        grid = Grid.around(vectors)
        centroids = _init_centroids(vectors, clusters, seed) - grid.origin
        blocks = build_blocks(vectors, grid, block_size)
    finally:
        release(vectors)
    for _ in range(rounds):
        previous = centroids
        centroids = _update_centroids(blocks, grid, centroids)
        if np.array_equal(previous, centroids):
            break
    assign = partial(_assign_clusters, grid=grid, centroids=centroids)
    members = materialize(
        blocks.mapInArrow(assign, "vec_id long, cluster int, distance long")
    )
    release(blocks)
    return ClusteringResult(
        members, materialize(_describe(members, centroids + grid.origin))
    )


def _quantize(embeddings: DataFrame, dimensions: int, scale: float) -> DataFrame:
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    return embeddings.filter((size(values) == dimensions) & is_finite).select(
        col("vec_id").cast("long").alias("id"),
        transform(values, lambda x: floor(x * float(scale))).alias("point"),
    )


def _init_centroids(vectors: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    sampled_rows = (
        vectors.withColumn("draw", sort_key)
        .orderBy(asc_nulls_last("draw"), "point")
        .take(num_clusters)
    )
    return np.array([row.point for row in sampled_rows], np.int64)


def _update_centroids(
    blocks: DataFrame, grid: Grid, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    compute_partial_sums = partial(_add_up, grid=grid, centroids=centroids)
    means = (
        blocks.select("box", "points")
        .mapInArrow(compute_partial_sums, "cluster long, size long, sums array<long>")
        .select("cluster", "size", posexplode("sums").alias("axis", "total"))
        .groupBy("cluster", "axis")
        .agg(expr("sum(CAST(total AS decimal(28))) div sum(size)"))
    )
    new_centroids = centroids.copy()
    for cluster, axis, mean in means.collect():
        new_centroids[cluster, axis] = mean
    return new_centroids


def _add_up(
    batches: Iterable[pa.RecordBatch], grid: Grid, centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(len(centroids), np.int64)
    sums = np.zeros_like(centroids)
    for block in (block for batch in batches for block in unpack_blocks(batch, grid)):
        assignments = block.nearest(centroids)
        sizes += (counts := np.bincount(assignments, minlength=len(centroids)))
        for cluster in np.flatnonzero(counts):
            sums[cluster] += block.points[assignments == cluster].sum(0)
    if len(nonempty := np.flatnonzero(sizes)):
        totals = to_list_array(
            sums[nonempty].ravel(), np.arange(len(nonempty) + 1) * len(grid.origin)
        )
        yield pa.record_batch(
            {"cluster": nonempty, "size": sizes[nonempty], "sums": totals}
        )


def _assign_clusters(
    batches: Iterable[pa.RecordBatch], grid: Grid, centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        assignments, distances = [], []
        for block in unpack_blocks(batch, grid):
            assignments.append(block.nearest(centroids))
            distances.append(block.distances(centroids[assignments[-1]]))
        yield pa.record_batch(
            {
                "vec_id": batch["ids"].flatten(),
                "cluster": np.concatenate(assignments).astype(np.int32),
                "distance": np.concatenate(distances),
            }
        )


def _describe(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroid_table = pa.table(
        {
            "cluster": pa.array(range(len(centroids)), pa.int32()),
            "centroid": pa.array(centroids.tolist(), pa.list_(pa.int64())),
        }
    )
    inertia = F.sum(col("distance").cast("decimal(28)"))
    cluster_stats = members.groupBy("cluster").agg(
        count("*").alias("size"), inertia.alias("inertia")
    )
    return (
        members.sparkSession.createDataFrame(centroid_table)
        .join(cluster_stats, "cluster", "left")
        .fillna(0)
    )
