"""Normalize statements: merge graphs, skolemize blank nodes and cast typed literals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    count,
    count_distinct,
    dense_rank,
    expr,
    lead,
    lit,
    when,
)

from tripleframe.functions import xsd
from tripleframe.functions.terms import (
    blank_scope,
    global_label,
    is_blank,
    normalized_literal,
)
from tripleframe.model import (
    BLANK,
    IRI,
    LITERAL_COLUMNS,
    NODE_POSITIONS,
    TRIPLE_COLUMNS,
)
from tripleframe.operators.joins import split_hot_keys
from tripleframe.vocabulary import XSD

# Deduplication key for statements, ignoring the graph.
MERGED_KEY = (*TRIPLE_COLUMNS, *LITERAL_COLUMNS, "subject_kind", "object_kind", "scope")

_CASTS = {
    XSD + "integer": ("as_integer", xsd.as_integer),
    XSD + "decimal": ("as_decimal", xsd.as_decimal),
    XSD + "double": ("as_double", xsd.as_double),
    XSD + "boolean": ("as_boolean", xsd.as_boolean),
    XSD + "date": ("as_date", xsd.as_date),
    XSD + "dateTime": ("as_time", xsd.as_timestamp),
}


def merge_graphs(statements: DataFrame) -> DataFrame:
    """Return the RDF merge of all graphs, with ``copies``, ``sources`` and ``first_loaded``.

    Language tags are lowercased and ``xsd:string`` is dropped, since neither change affects RDF
    semantics. ``scope`` keeps blank nodes from different sources distinct.

    Each statement is shuffled once, except for hot keys, which use a two-stage aggregation.
    Detecting them takes an extra scan, so materialize ``statements`` first if it is expensive.
    """
    scope = {"scope": blank_scope("subject", "object")}
    normalized = statements.withColumns(normalized_literal() | scope)
    hot_rows, other_rows = split_hot_keys(normalized, TRIPLE_COLUMNS)
    return _merge_single_stage(other_rows).union(_merge_two_stage(hot_rows))


def _merge_single_stage(statements: DataFrame) -> DataFrame:
    """Deduplicate in one shuffle: compute running totals in source order and keep the last row."""
    by_source = Window.partitionBy(*MERGED_KEY).orderBy(asc_nulls_first("source"))
    running_window = by_source.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copies = count("*").over(running_window)
    # dense_rank includes a null source, which must not count towards the distinct sources.
    has_null_source = count("source").over(running_window) < copies
    totals = statements.select(
        *MERGED_KEY,
        copies.alias("copies"),
        (dense_rank().over(by_source) - has_null_source.cast("long")).alias("sources"),
        F.min("loaded_at").over(running_window).alias("first_loaded"),
        lead(lit(False), default=True).over(by_source).alias("is_last"),
    )
    return totals.filter("is_last").drop("is_last")


def _merge_two_stage(statements: DataFrame) -> DataFrame:
    """Deduplicate in two shuffles, by source then statement, so no task gets all duplicates."""
    return statements.groupBy(*MERGED_KEY).agg(
        count("*").alias("copies"),
        count_distinct("source").alias("sources"),
        F.min("loaded_at").alias("first_loaded"),
    )


def skolemize(statements: DataFrame, authority: str) -> DataFrame:
    """Replace each blank node with an IRI under ``authority`` derived from its source and label."""
    base = lit(f"{authority.rstrip('/')}/.well-known/genid/")
    replacements = {}
    for position in NODE_POSITIONS:
        iri = concat(base, global_label(position))
        kind = col(f"{position}_kind")
        replacements[position] = when(is_blank(position), iri).otherwise(col(position))
        replacements[f"{position}_kind"] = when(kind == BLANK, IRI).otherwise(kind)
    return statements.withColumns(replacements)


def cast_literals(statements: DataFrame) -> DataFrame:
    """Select literals of the six supported XSD types and cast each into its ``as_*`` column.

    If the text is invalid for its datatype, ``well_typed`` is false and all ``as_*`` are null.
    """
    datatype = col("object_datatype")
    text = col("object")
    typed_cols = {
        name: when(datatype == iri, cast(text)) for iri, (name, cast) in _CASTS.items()
    }
    well_typed = expr(" OR ".join(f"{name} IS NOT NULL" for name in typed_cols))
    return (
        statements.filter(datatype.isin(*_CASTS))
        .withColumns(typed_cols)
        .select(*TRIPLE_COLUMNS, datatype, well_typed.alias("well_typed"), *typed_cols)
    )
