"""Graph pattern matching on IRI-to-IRI edges, treated as one set across all graphs and sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tripleframe.functions.terms import has_predicate, is_iri
from tripleframe.model import TRIPLE_COLUMNS
from tripleframe.operators.joins import (
    many_to_many_join,
    splittable_join,
    repartition_for_compute,
)
from tripleframe.storage import materialize

# A (subject, predicate, object) triple pattern. Each term is an IRI or a variable such as "?work".
Pattern = tuple[str, str, str]


def links(statements: DataFrame, predicate: str) -> DataFrame:
    """Return the IRI-to-IRI edges (``start``, ``end``) for ``predicate``, including duplicates."""
    edges = statements.filter(has_predicate(predicate) & is_iri("subject", "object"))
    return edges.select("subject", "object").toDF("start", "end")


def match_patterns(
    statements: DataFrame,
    required: Sequence[Pattern],
    excluded: Sequence[Pattern] = (),
    optional: Sequence[Pattern] = (),
) -> DataFrame:
    """Return the distinct bindings that match all required patterns and no excluded pattern.

    Variables of an optional pattern are null where it does not match. Each pattern must share a
    variable with the preceding patterns, which prevents cross joins.
    """
    solutions = _match_pattern(statements, required[0])
    for patterns, how in (
        (required[1:], "inner"),
        (excluded, "left_anti"),
        (optional, "left"),
    ):
        for pattern in patterns:
            bindings = _match_pattern(statements, pattern)
            join_keys = [name for name in bindings.columns if name in solutions.columns]
            if not join_keys:
                raise ValueError(
                    f"{pattern} shares no variable with the patterns before it"
                )
            if how == "inner" and len(join_keys) < len(bindings.columns):
                solutions = many_to_many_join(solutions, bindings, join_keys)
            else:
                solutions = splittable_join(solutions, bindings, join_keys, how)
    return solutions


def co_occurrences(edges: DataFrame, block_size: int = 1_000) -> DataFrame:
    """Return the distinct pairs (``first`` < ``second``) of end nodes that share a start node.

    Every pair is part of the output, so none can be pruned. To limit skew, a high-degree start
    node's edges are split into blocks of about ``block_size``, with one join key per block pair.
    """
    distinct_edges = materialize(edges.distinct())
    degrees = distinct_edges.groupBy("start").count().filter("count > 1")
    blocked = splittable_join(distinct_edges, degrees, ["start"]).select(
        "start", "end", ceil(col("count") / block_size).alias("blocks")
    )
    block_id = pmod(xxhash64("end"), col("blocks"))
    left = blocked.select(
        "start", block_id, explode(sequence(block_id, col("blocks") - 1)), "end"
    )
    right = blocked.select(
        "start", explode(sequence(lit(0), block_id)), block_id, "end"
    )
    join_keys = ["start", "row", "column"]
    return (
        repartition_for_compute(left.toDF(*join_keys, "one"), *join_keys)
        .join(
            repartition_for_compute(right.toDF(*join_keys, "other"), *join_keys),
            join_keys,
        )
        .filter("one < other OR row < column")
        .select(
            least("one", "other").alias("first"),
            greatest("one", "other").alias("second"),
        )
        .distinct()
    )


def _match_pattern(statements: DataFrame, pattern: Pattern) -> DataFrame:
    condition = is_iri("subject", "object")
    variables: dict[str, str] = {}
    for position, term in zip(TRIPLE_COLUMNS, pattern):
        if not term.startswith("?"):
            condition &= col(position) == term
        elif variables.setdefault(term[1:], position) != position:
            condition &= col(position) == col(variables[term[1:]])
    return (
        statements.filter(condition)
        .select(*variables.values())
        .toDF(*variables)
        .distinct()
    )
