"""Link prediction: suggest the most likely missing links in an undirected graph.

A common neighbour of degree d has weight 1/d, as in the resource-allocation index (Zhou, Lü
and Zhang, 2009). Weights are summed over all common neighbours, with no degree cutoff. The score is
that sum times the candidate's degree, which models preferential attachment. Ties go to the
candidate with the higher degree, then to the smaller identifier.

The threshold algorithm (Fagin, Lotem and Naor, 2003) finds the exact top candidates without
enumerating all pairs of a hub's neighbours. Adjacency lists are sorted in tie-break order, and a
node stops scanning its neighbours' lists once no later entry could beat its current candidates.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from tripleframe.learning.evaluation import (
    EvaluationResult,
    is_held_out,
    measure_hit_rate,
)
from tripleframe.operators.joins import splittable_join
from tripleframe.operators.ordering import add_row_number
from tripleframe.operators.traversal import to_undirected
from tripleframe.storage import (
    materialize,
    materialize_with_count,
    materialize_with_cleanup,
    release,
)

_HELD_OUT_SIXTEENTHS = 2
# Weights are stored as fixed-point integers so that sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 10**12


def suggest_and_evaluate(edges: DataFrame, count: int = 5) -> EvaluationResult:
    """Suggest links from seven eighths of the edges, and measure recall on the held-out rest."""
    min_node = least("start", "end")
    max_node = greatest("start", "end")
    held_out = is_held_out(concat_ws(" ", min_node, max_node), _HELD_OUT_SIXTEENTHS)
    suggestions = materialize_with_cleanup(
        suggest_links, edges.filter(~held_out), count
    )

    train_nodes = edges.filter(~held_out & (min_node < max_node)).select(
        explode(array("start", "end"))
    )
    test_edges = (
        edges.filter(held_out & (min_node < max_node))
        .select(min_node, max_node)
        .distinct()
    )
    test_edges = test_edges.toDF("start", "end")
    for endpoint in test_edges.columns:
        test_edges = splittable_join(
            test_edges, train_nodes.distinct().toDF(endpoint), [endpoint], "left_semi"
        )
    predicted_edges = suggestions.selectExpr(
        "least(node, candidate) AS start",
        "greatest(node, candidate) AS end",
        "true AS found",
    )
    test_df = test_edges.join(predicted_edges.distinct(), ["start", "end"], "left")
    return EvaluationResult(
        suggestions, measure_hit_rate("Missing links found", test_df, col("found"))
    )


def suggest_links(edges: DataFrame, count: int = 5, first_depth: int = 64) -> DataFrame:
    """Return the top ``count`` unlinked candidates per ``node``, with ``rank`` and ``score``.

    The first pass scans adjacency lists to ``first_depth``. Each later pass scans four times as
    deep for the nodes that are still pending. The depth does not affect the results.
    """
    links = materialize(to_undirected(edges).toDF("via", "node"))
    degrees = materialize(links.groupBy("node").agg(F.count("*").alias("degree")))
    sort_order = [desc("degree"), "node"]
    ranked_neighbours = add_row_number(
        splittable_join(links, degrees, ["node"]), "via", sort_order, "place"
    )
    list_stats = degrees.selectExpr(
        "node AS via", "degree AS length", f"{_FIXED_POINT_SCALE} div degree AS weight"
    )
    adjacency = materialize(splittable_join(ranked_neighbours, list_stats, ["via"]))
    seed_candidates = _popular_candidates(adjacency, degrees, count)

    completed_dfs = []
    pending = degrees.select("node")
    depth = first_depth
    remaining = True
    while remaining:
        active_lists = splittable_join(adjacency, pending, ["node"], "left_semi")
        top_k = materialize(
            _top_candidates(
                _candidate_weights(active_lists, adjacency, seed_candidates, depth),
                adjacency,
                degrees,
                count,
            )
        )
        pending, remaining = materialize_with_count(
            _pending_nodes(active_lists, adjacency, top_k, depth, count)
        )
        completed_dfs.append(top_k.join(pending, "node", "left_anti"))
        seed_candidates = top_k.join(pending, "node", "left_semi")
        depth = 4 * depth
    result = reduce(DataFrame.union, completed_dfs)
    release(links, degrees, adjacency)
    return result.selectExpr(
        "node", "rank", "candidate", f"double(points) / {_FIXED_POINT_SCALE} AS score"
    )


def _popular_candidates(
    adjacency: DataFrame, degrees: DataFrame, count: int
) -> DataFrame:
    """Pair each node with enough top-degree nodes to leave ``count`` that it is not linked to."""
    all_nodes = degrees.withColumn("all", lit(0))
    ranked = add_row_number(all_nodes, "all", [desc("degree"), "node"], "place")
    positions = degrees.selectExpr(
        "node", f"explode(sequence(1L, {count + 1})) AS place"
    ).union(adjacency.selectExpr("node", f"place + {count + 1}"))
    return splittable_join(
        positions, ranked.selectExpr("place", "node AS candidate"), ["place"]
    )


def _candidate_weights(
    active_lists: DataFrame,
    adjacency: DataFrame,
    seed_candidates: DataFrame,
    depth: int,
) -> DataFrame:
    """Compute the total weight of seed candidates and those within ``depth`` in a node's lists."""
    pair_columns = ["node", "candidate"]
    is_long = col("length") > depth
    list_prefixes = adjacency.filter(col("place") <= depth).selectExpr(
        "via", "node AS candidate"
    )
    short_list_weights = (
        splittable_join(active_lists, list_prefixes, ["via"])
        .select(
            *pair_columns, when(is_long, 0).otherwise(col("weight")).alias("weight")
        )
        .union(seed_candidates.select(*pair_columns, lit(0)))
        .groupBy(*pair_columns)
        .agg(F.sum("weight").alias("weight"))
    )
    # Probe long lists instead of scanning them, starting from the endpoint that is in fewer lists.
    members = adjacency.filter(is_long).selectExpr("via", "node AS member", "weight")
    membership_counts = members.groupBy("member").count()
    pairs = short_list_weights.select(*pair_columns)
    for endpoint in pair_columns:
        pairs = splittable_join(
            pairs, membership_counts.toDF(endpoint, f"{endpoint}_lists"), [endpoint]
        )
    pairs = pairs.selectExpr(
        *pair_columns,
        "if(node_lists < candidate_lists, node, candidate) AS member",
        "if(node_lists < candidate_lists, candidate, node) AS other",
    )
    other_members = members.selectExpr("via", "member AS other")
    long_list_weights = splittable_join(
        splittable_join(pairs, members, ["member"]), other_members, ["via", "other"]
    )
    all_weights = short_list_weights.union(
        long_list_weights.select(*pair_columns, "weight")
    )
    return all_weights.groupBy(*pair_columns).agg(
        F.sum(col("weight").cast("decimal(20)")).alias("weight")
    )


def _top_candidates(
    weights: DataFrame, adjacency: DataFrame, degrees: DataFrame, count: int
) -> DataFrame:
    linked = adjacency.selectExpr("node", "via AS candidate")
    unlinked = weights.filter("node <> candidate").join(
        linked, linked.columns, "left_anti"
    )
    rank_window = Window.partitionBy("node").orderBy(
        desc("points"), desc("degree"), "candidate"
    )
    return (
        splittable_join(unlinked, degrees.toDF("candidate", "degree"), ["candidate"])
        .withColumn("points", col("weight") * col("degree"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= count)
    )


def _pending_nodes(
    active_lists: DataFrame,
    adjacency: DataFrame,
    top_k: DataFrame,
    depth: int,
    count: int,
) -> DataFrame:
    """Return the nodes whose lowest-ranked suggestion could still lose to an unscanned candidate."""
    next_entries = adjacency.filter(col("place") == depth + 1).selectExpr(
        "via", "decimal(degree) * weight AS points", "struct(-degree, node) AS tie"
    )
    upper_bounds = (
        splittable_join(active_lists.select("node", "via"), next_entries, ["via"])
        .groupBy("node")
        .agg(F.sum("points").alias("bound"), F.min("tie").alias("tie"))
    )
    stop_condition = (
        "points > bound OR points = bound AND struct(-degree, candidate) <= tie"
    )
    lowest_ranked = upper_bounds.join(top_k.filter(col("rank") == count), "node")
    return lowest_ranked.filter(f"NOT ({stop_condition})").select("node")
