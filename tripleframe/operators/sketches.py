"""Approximate statistics from bounded-size sketches, for stores too large for exact queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    percentile_approx,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tripleframe.functions.terms import is_iri
from tripleframe.functions.xsd import as_double
from tripleframe.operators.joins import many_to_many_join, splittable_join
from tripleframe.operators.ordering import add_row_number
from tripleframe.storage import materialize, materialize_with_metrics
from tripleframe.vocabulary import XSD

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MAX_HASH = 2**63 - 1
_EPSILON = 1e-9


def estimate_distinct_terms(
    statements: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct subjects and objects per predicate, with an exact ``statements`` count.

    The default HyperLogLog precision has a standard error of 0.8 percent.
    """

    def approx_distinct(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(column), precision_bits))

    return statements.groupBy("predicate").agg(
        count("*").alias("statements"),
        approx_distinct("subject").alias("subjects"),
        approx_distinct("object").alias("objects"),
    )


def find_frequent_terms(statements: DataFrame, share: float = 0.001) -> DataFrame:
    """Return the IRIs with at least ``share`` of all IRI ``occurrences`` as subject or object.

    A Misra-Gries pass finds at most 2 / share candidates, with no false negatives, and a second
    pass counts only those. Neither pass shuffles more than that many rows per task.
    """
    iris = (when(is_iri(position), col(position)) for position in ("subject", "object"))
    terms = statements.select(explode(array(*iris)).alias("term")).dropna()
    sketch = terms.freqItems(["term"], share / 2)
    candidates = sketch.select(explode("term_freqItems").alias("candidate"))
    counts, (total,) = materialize_with_metrics(
        terms.join(broadcast(candidates), col("term") == col("candidate"), "left")
        .groupBy(col("candidate").alias("term"))
        .agg(count("*").alias("occurrences")),
        F.sum("occurrences"),
    )
    return counts.dropna().filter(col("occurrences") / (total or 1) >= share)


def estimate_literal_quantiles(
    statements: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Return count, min, max and approximate quantiles of finite numeric literals per predicate."""
    is_numeric = col("object_datatype").isin(
        XSD + "integer", XSD + "decimal", XSD + "double"
    )
    quantiles = percentile_approx("value", list(_QUANTILES.values()), accuracy)
    return (
        statements.filter(is_numeric)
        .select("predicate", explode(array(as_double(col("object")))).alias("value"))
        .filter(F.abs("value") < float("inf"))
        .groupBy("predicate")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_graph_overlap(
    statements: DataFrame, wanted: float = 0.08, tolerance: float = 0.03
) -> DataFrame:
    """Estimate the Jaccard similarity (``overlap``) of IRI subjects between pairs of named graphs.

    Each graph gets a bottom-k sketch of its subject hashes, sized so that ``tolerance`` is five
    standard errors. Every pair that could reach the ``wanted`` threshold is estimated, and returned
    if the estimate is at least ``wanted - tolerance``. Graphs smaller than the sketch size keep all
    their subjects, so they are compared exactly.
    """
    subject_hashes = statements.filter(
        col("graph").isNotNull() & is_iri("graph", "subject")
    ).select("graph", shiftrightunsigned(xxhash64("subject"), 1).alias("hash"))
    subject_hashes = materialize(subject_hashes.distinct())
    sample = materialize(_bottom_k_sketch(subject_hashes, size=(2.5 / tolerance) ** 2))
    sketches = sample.groupBy("graph", "limit").agg(
        collect_list("hash").alias("hashes")
    )
    pairs = find_overlap_candidates(subject_hashes, wanted)
    for side in "ab":
        renamed = sketches.toDF(f"graph_{side}", f"limit_{side}", side)
        pairs = splittable_join(pairs, renamed, [f"graph_{side}"])
    # Ignore hashes above the smaller limit, because only one of the two sketches covers them.
    comparable = F.filter(
        array_union("a", "b"), lambda h: h <= least("limit_a", "limit_b")
    )
    jaccard = F.size(array_intersect("a", "b")) / F.size(comparable)
    estimates = pairs.select(
        "graph_a", "graph_b", explode(array(jaccard)).alias("overlap")
    )
    return estimates.filter(col("overlap") >= wanted - tolerance)


def find_overlap_candidates(subject_hashes: DataFrame, wanted: float) -> DataFrame:
    """Return the graph pairs whose Jaccard similarity could reach the ``wanted`` threshold.

    Applies prefix filtering (Xiao, Wang, Lin and Yu, 2008) to each graph's distinct hashes. With
    subjects sorted rarest first, a qualifying pair shares one from a short prefix of the smaller
    graph and a longer prefix of the larger. A very frequent subject sorts last in every graph, so
    it generates a pair only if that subject alone is enough to meet the threshold.
    """
    sizes = subject_hashes.groupBy("graph").agg(count("*").alias("size"))
    shared = splittable_join(
        subject_hashes,
        subject_hashes.groupBy("hash").count().filter("count > 1"),
        ["hash"],
    )
    ranked = add_row_number(shared, "graph", [desc("count"), "hash"], "from_end")
    entries = materialize(splittable_join(ranked, sizes, ["graph"]))

    def select_prefix(min_fraction: float) -> DataFrame:
        min_overlap = min_fraction * col("size") - _EPSILON
        return entries.filter(col("from_end") >= min_overlap).select(
            "hash", "graph", "size"
        )

    larger_prefixes = select_prefix(wanted).toDF("hash", "larger", "larger_size")
    return (
        many_to_many_join(
            larger_prefixes, select_prefix(2 * wanted / (1 + wanted)), ["hash"]
        )
        .filter("size < larger_size OR size = larger_size AND graph < larger")
        .filter(col("size") >= wanted * col("larger_size") - _EPSILON)
        .selectExpr(
            "least(graph, larger) AS graph_a", "greatest(graph, larger) AS graph_b"
        )
        .distinct()
    )


def _bottom_k_sketch(subject_hashes: DataFrame, size: float) -> DataFrame:
    """Keep each graph's subject hashes up to a ``limit`` chosen to retain about ``size`` rows."""
    fraction = size / count("*")
    limit = when(fraction < 1, floor(fraction * _MAX_HASH)).otherwise(_MAX_HASH)
    limits = subject_hashes.groupBy("graph").agg(limit.alias("limit"))
    return splittable_join(subject_hashes, limits, ["graph"]).filter("hash <= limit")
