"""Aggregate statements into one row per resource.

Values are selected with aggregations rather than window functions, so hot keys are partially
aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    expr,
    lit,
    lower,
    struct,
    translate,
    trim,
    when,
)

from tripleframe.functions.terms import (
    has_predicate,
    is_iri,
    is_literal,
    is_type_assertion,
)
from tripleframe.operators.joins import splittable_join
from tripleframe.operators.patterns import links
from tripleframe.vocabulary import OWL, RDF_TYPE, RDFS_LABEL


class Property(NamedTuple):
    """A property table column: the minimum or distinct count of the objects of a given kind."""

    predicate: str
    kind: str
    count: bool = False


def property_table(
    statements: DataFrame, classes: Sequence[str], properties: Mapping[str, Property]
) -> DataFrame:
    """Pivot the IRI subjects of any of ``classes`` into a wide table, with one scan and no join."""
    is_member = is_type_assertion(*classes)
    aggregations = []
    for name, (predicate, kind, count) in properties.items():
        value = when(
            has_predicate(predicate) & (col("object_kind") == kind), col("object")
        )
        aggregations.append(
            (count_distinct(value) if count else F.min(value)).alias(name)
        )
    is_requested = has_predicate(*(prop.predicate for prop in properties.values()))
    return (
        statements.filter(is_iri("subject") & (is_member | is_requested))
        .groupBy("subject")
        .agg(bool_or(is_member).alias("_is_member"), *aggregations)
        .filter("_is_member")
        .drop("_is_member")
    )


def select_preferred_labels(
    statements: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return the preferred ``label`` and its lowercased ``lang`` for each IRI subject.

    ``languages`` are tried in order, each as an exact match and then with a region subtag. Untagged
    labels rank next, then all others. Ties are broken by smallest label, then smallest tag.
    """
    lang = lower("object_lang")
    preferences = []
    for language in map(str.lower, languages):
        preferences += [lang == language, lang.startswith(f"{language}-")]
    preferences += [lang.isNull(), lit(True)]
    rank = coalesce(
        *(when(condition, index) for index, condition in enumerate(preferences))
    )
    candidate = struct(
        rank.alias("rank"), col("object").alias("label"), lang.alias("lang")
    )
    return (
        statements.filter(has_predicate(RDFS_LABEL) & is_iri("subject") & is_literal())
        .groupBy("subject")
        .agg(F.min(candidate).alias("best"))
        .select("subject", "best.label", "best.lang")
    )


def fuse_values(statements: DataFrame, ontology: DataFrame) -> DataFrame:
    """Select the object asserted by the most sources, per IRI subject and functional property.

    Ties are broken by latest load time, then by smallest object value.
    """
    functional_properties = ontology.filter(is_functional_property_axiom()).select(
        col("subject").alias("predicate")
    )
    candidates = (
        splittable_join(
            statements.filter(is_iri("subject")),
            functional_properties,
            ["predicate"],
            "left_semi",
        )
        .groupBy("subject", "predicate", "object")
        .agg(
            count_distinct("source").alias("votes"),
            F.max("loaded_at").alias("last_loaded"),
        )
    )
    age = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - last_loaded")
    winner = F.min(struct(-col("votes"), age, "object", "votes")).alias("winner")
    return (
        candidates.groupBy("subject", "predicate")
        .agg(winner, F.count("*").alias("candidates"))
        .select("subject", "predicate", "winner.object", "winner.votes", "candidates")
    )


def link_by_mailbox(
    df: DataFrame,
    email_col: str,
    statements: DataFrame,
    mailbox_predicate: str,
    creator_predicate: str,
) -> DataFrame:
    """Enrich each row with the ``person`` matching its email address and their ``works`` count.

    Matching ignores ASCII case and spaces around the row's address. If several people share an
    address, ``matches`` counts them, ``person`` is the smallest IRI, and ``works`` covers them all.
    """
    owners = links(statements, mailbox_predicate).select(
        col("start").alias("person"), _ascii_lower(col("end")).alias("_address")
    )
    works = links(statements, creator_predicate).toDF("work", "person")
    by_address = (
        splittable_join(owners.distinct(), works, ["person"], "left")
        .groupBy("_address")
        .agg(
            F.min("person").alias("person"),
            count_distinct("person").alias("matches"),
            count_distinct("work").alias("works"),
        )
    )
    with_address = df.withColumn(
        "_address", _ascii_lower(concat(lit("mailto:"), trim(email_col)))
    )
    enriched = splittable_join(with_address, by_address, ["_address"], "left")
    return enriched.drop("_address").fillna(0, ["matches", "works"])


def is_functional_property_axiom() -> Column:
    """Return whether an axiom declares its subject a functional (single-valued) property."""
    return has_predicate(RDF_TYPE) & (col("object") == OWL + "FunctionalProperty")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
