"""Rank resources with PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tripleframe.functions.terms import has_predicate, is_iri
from tripleframe.operators.joins import splittable_join
from tripleframe.storage import (
    materialize_with_count,
    materialize_with_metrics,
    release,
)
from tripleframe.vocabulary import RDF_TYPE

_EDGES_PER_TASK = 5_000_000


def resource_edges(statements: DataFrame) -> DataFrame:
    """Return the distinct edges between IRIs, excluding self-loops and ``rdf:type`` statements."""
    is_link = is_iri("subject", "object") & ~has_predicate(RDF_TYPE)
    pairs = statements.filter(is_link).select("subject", "object").toDF("start", "end")
    return pairs.filter("start <> end").distinct()


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_bundle: int = 10_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. The edges must be distinct.

    The score of dangling nodes (no outgoing edges) is redistributed uniformly. Iterations use
    integer ids. Adjacency lists are stored as arrays (bundles), several for a high-degree node.
    Bundles are partitioned once, so each iteration shuffles only the scores, never the graph.
    """
    edges, edge_count = materialize_with_count(edges)
    num_partitions = max(
        edge_count // _EDGES_PER_TASK,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    is_dangling = col("degree") == 0
    nodes, (node_count, dangling_count) = materialize_with_metrics(
        _assign_node_ids(edges), count("*"), count_if(is_dangling)
    )
    if node_count == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    bundle_count = ceil(col("degree") / edges_per_bundle)
    bundle_index = explode(sequence(lit(0), bundle_count - 1)).alias("bundle")
    dangling_sum = F.sum(when(is_dangling, col("score")).otherwise(0))
    scores = nodes.withColumn("score", lit(1 / node_count))
    dangling_mass = dangling_count / node_count
    bundles = _build_adjacency_bundles(
        edges, nodes, bundle_count, num_partitions
    ).persist()
    try:
        for _ in range(iterations):
            contribution = expr("score / degree AS share")
            outgoing = scores.filter(~is_dangling).select(
                "id", bundle_index, contribution
            )
            contributions = bundles.join(
                outgoing.hint("shuffle_hash"), ["id", "bundle"]
            )
            base_score = (1 - damping + damping * dangling_mass) / node_count
            updated = (
                contributions.selectExpr(
                    "explode(targets) AS id", "0L AS degree", "share"
                )
                .union(nodes.selectExpr("id", "degree", "0D"))
                .groupBy("id")
                .agg(F.sum("degree"), base_score + damping * F.sum("share"))
                .toDF("id", "degree", "score")
            )
            next_scores, (dangling_mass,) = materialize_with_metrics(
                updated, dangling_sum
            )
            release(scores)
            scores = next_scores
    finally:
        bundles.unpersist()
        release(edges)
    return nodes.join(scores, "id").select("node", "score")


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr("stack(2, start, 1, end, 0) AS (node, outgoing)")
        .groupBy("node")
        .agg(F.sum("outgoing").alias("degree"))
        .withColumn("id", monotonically_increasing_id())
    )


def _build_adjacency_bundles(
    edges: DataFrame, nodes: DataFrame, bundle_count: Column, num_partitions: int
) -> DataFrame:
    target_ids = nodes.selectExpr("node AS end", "id AS target")
    indexed_edges = splittable_join(edges, target_ids, ["end"]).select(
        "start", "target"
    )
    return (
        splittable_join(
            indexed_edges, nodes.withColumnRenamed("node", "start"), ["start"]
        )
        .withColumn("bundle", pmod(xxhash64("target"), bundle_count))
        .repartition(num_partitions, "id", "bundle")
        .groupBy("id", "bundle")
        .agg(collect_list("target").alias("targets"))
    )
