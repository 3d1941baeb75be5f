"""Data quality checks for referential integrity and ontology conformance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, expr, when

from tripleframe.functions.terms import has_predicate, is_iri, is_literal
from tripleframe.operators.entities import is_functional_property_axiom
from tripleframe.operators.joins import splittable_join
from tripleframe.vocabulary import RDF, RDF_TYPE, RDFS, XSD


def find_dangling_links(statements: DataFrame) -> DataFrame:
    """Count links to HTTP(S) IRIs that never appear as a subject, by ``target`` and predicate.

    Classes, properties and W3C terms are excluded: a store is not expected to describe vocabulary.
    """
    target = col("object")
    is_link = (
        is_iri("object")
        & (target.startswith("http://") | target.startswith("https://"))
        & ~target.startswith("http://www.w3.org/")
        & ~has_predicate(RDF_TYPE, RDF + "predicate")
    )
    link_counts = (
        statements.filter(is_link)
        .groupBy(target.alias("target"), "predicate", "source")
        .agg(count("*").alias("links"))
    )
    subjects = (
        statements.filter(is_iri("subject")).selectExpr("subject AS target").distinct()
    )
    return (
        splittable_join(link_counts, subjects, ["target"], "left_anti")
        .groupBy("target", "predicate")
        .agg(F.sum("links").alias("links"), count("*").alias("sources"))
    )


def find_ontology_violations(statements: DataFrame, ontology: DataFrame) -> DataFrame:
    """Return ontology violations, grouped by IRI subject, predicate and ``rule``.

    Each row has the number of distinct ``offending`` objects and one ``example``.
    ``several_values`` violates a functional property, ``wrong_datatype`` an XSD range, and
    ``literal_for_resource`` any other range.
    """
    is_range = has_predicate(RDFS + "range")
    is_xsd = col("object").startswith(XSD)
    datatypes = when(is_range & is_xsd, col("object"))
    axioms = ontology.groupBy(col("subject").alias("predicate")).agg(
        bool_or(is_functional_property_axiom()).alias("functional"),
        bool_or(is_range & ~is_xsd).alias("takes_resources"),
        F.min(datatypes).alias("first_type"),
        F.max(datatypes).alias("last_type"),
    )
    rules = {
        "several_values": col("functional"),
        "wrong_datatype": expr(
            "first_type IS NOT NULL"
            " AND NOT (object_datatype <=> first_type AND object_datatype <=> last_type)"
        ),
        "literal_for_resource": col("takes_resources") & is_literal(),
    }
    candidates = (
        splittable_join(statements.filter(is_iri("subject")), axioms, ["predicate"])
        .withColumn(
            "rule", explode(array(*(when(c, rule) for rule, c in rules.items())))
        )
        .filter("rule IS NOT NULL")
        .select("subject", "predicate", "rule", "object")
        .distinct()
    )
    return (
        candidates.groupBy("subject", "predicate", "rule")
        .agg(count("*").alias("offending"), F.min("object").alias("example"))
        .filter("rule <> 'several_values' OR offending > 1")
    )
