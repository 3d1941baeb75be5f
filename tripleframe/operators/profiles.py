"""Exact statistics for profiling a graph. Blank node labels are counted once per source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    lower,
    sort_array,
    when,
)

from tripleframe.functions.terms import (
    has_predicate,
    is_blank,
    is_iri,
    is_literal,
    node_id,
    is_type_assertion,
)
from tripleframe.operators.joins import splittable_join
from tripleframe.vocabulary import RDF_TYPE


def graph_profile(statements: DataFrame) -> DataFrame:
    """Count the statements, resources, vocabulary terms and sources of each named graph.

    Statements outside IRI-named graphs are grouped under a null ``graph``.
    """
    return statements.groupBy(when(is_iri("graph"), col("graph")).alias("graph")).agg(
        count("*").alias("statements"),
        count_if(is_literal()).alias("literals"),
        count_distinct(when(is_iri("subject"), col("subject"))).alias("entities"),
        count_distinct(when(is_blank("subject"), node_id("subject"))).alias(
            "blank_subjects"
        ),
        count_distinct("predicate").alias("predicates"),
        count_distinct(when(is_type_assertion(), col("object"))).alias("classes"),
        count_distinct("source").alias("sources"),
    )


def predicate_profile(statements: DataFrame) -> DataFrame:
    """Summarize predicate usage by object kind, datatype and lowercased language tag."""
    lang = lower("object_lang").alias("lang")
    return statements.groupBy("predicate", "object_kind", "object_datatype", lang).agg(
        count("*").alias("statements"),
        count_distinct("source").alias("files"),
        count_distinct(node_id("subject")).alias("subjects"),
        F.max(length("object")).alias("longest_object"),
    )


def class_links(statements: DataFrame) -> DataFrame:
    """Count distinct ``links`` between classes per predicate. Untyped nodes have a null class."""
    classes = (
        statements.filter(is_type_assertion())
        .select(node_id("subject"), "object")
        .distinct()
    )
    link_counts = (
        statements.filter(~has_predicate(RDF_TYPE) & ~is_literal())
        .select(
            node_id("subject").alias("subject"),
            "predicate",
            node_id("object").alias("object"),
        )
        .distinct()
        .withColumn("links", lit(1))
    )
    # Aggregate after each join to reduce a high-degree subject's links before they fan out by class.
    for position in ("object", "subject"):
        typed = splittable_join(
            link_counts, classes.toDF(position, f"{position}_class"), [position], "left"
        )
        link_counts = typed.groupBy(*typed.drop(position, "links").columns).agg(
            F.sum("links").alias("links")
        )
    return link_counts.select("subject_class", "predicate", "object_class", "links")


def predicate_sets(statements: DataFrame) -> DataFrame:
    """Group subjects by their set of predicates, counting ``subjects`` and ``statements``."""
    predicate_set = array_join(sort_array(collect_set("predicate")), " ")
    return (
        statements.groupBy(node_id("subject"))
        .agg(predicate_set.alias("predicate_set"), count("*").alias("statements"))
        .groupBy("predicate_set")
        .agg(count("*").alias("subjects"), F.sum("statements").alias("statements"))
    )
