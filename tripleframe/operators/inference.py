"""RDFS class inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    stack,
    struct,
    substr,
    when,
)

from tripleframe.functions.terms import has_predicate, is_iri
from tripleframe.operators.joins import splittable_join
from tripleframe.operators.traversal import transitive_closure
from tripleframe.storage import materialize
from tripleframe.vocabulary import RDF_TYPE, RDFS, XSD

# Prefixes for facts about a resource: subject of a property, object of one, or member of a class.
_SUBJECT_OF = "subject of "
_OBJECT_OF = "object of "
_MEMBER_OF = "member of "

# Rules as (axiom predicate, premise prefix for its subject, conclusion prefix for its object).
_IMPLICATIONS = (
    (RDFS + "subPropertyOf", _SUBJECT_OF, _SUBJECT_OF),
    (RDFS + "subPropertyOf", _OBJECT_OF, _OBJECT_OF),
    (RDFS + "domain", _SUBJECT_OF, _MEMBER_OF),
    (RDFS + "range", _OBJECT_OF, _MEMBER_OF),
    (RDFS + "subClassOf", _MEMBER_OF, _MEMBER_OF),
)


def infer_classes(statements: DataFrame, ontology: DataFrame) -> DataFrame:
    """Return every ``class_iri`` of each IRI ``entity`` and whether it was explicitly ``asserted``.

    Each RDFS rule depends on a single fact, so the fixpoint is computed over the axioms alone. The
    facts are then joined once against that transitive closure.
    """
    closure = transitive_closure(_implication_edges(ontology))
    implied_classes = materialize(
        closure.filter(col("end").startswith(_MEMBER_OF))
        .groupBy(col("start").alias("known"))
        .agg(collect_list(_strip_prefix("end", _MEMBER_OF)).alias("classes"))
    )
    type_predicates = closure.filter(col("end") == _SUBJECT_OF + RDF_TYPE).select(
        _strip_prefix("start", _SUBJECT_OF).alias("predicate"),
        lit(True).alias("implies_type"),
    )
    facts = splittable_join(statements, type_predicates, ["predicate"], "left")

    subject_iri = when(is_iri("subject"), col("subject"))
    null_string = lit(None).cast("string")
    object_iri = when(is_iri("object"), col("object"))
    assigns_class = is_iri("object") & (has_predicate(RDF_TYPE) | col("implies_type"))
    evidence = stack(
        lit(3),
        *(subject_iri, concat(lit(_SUBJECT_OF), "predicate"), null_string),
        *(object_iri, concat(lit(_OBJECT_OF), "predicate"), null_string),
        *(
            when(assigns_class, subject_iri),
            concat(lit(_MEMBER_OF), "object"),
            col("object"),
        ),
    ).alias("entity", "known", "stated")
    entity_facts = facts.select(
        evidence, has_predicate(RDF_TYPE).alias("direct")
    ).dropna(subset="entity")
    all_classes = concat(array("stated"), coalesce("classes", array()))
    is_asserted = col("direct") & col("class_iri").eqNullSafe(col("stated"))
    return (
        splittable_join(entity_facts, implied_classes, ["known"], "left")
        .withColumn("class_iri", explode(all_classes))
        .filter("class_iri IS NOT NULL")
        .groupBy("entity", "class_iri")
        .agg(bool_or(is_asserted).alias("asserted"))
    )


def _implication_edges(ontology: DataFrame) -> DataFrame:
    is_datatype_range = has_predicate(RDFS + "range") & col("object").startswith(XSD)
    edges = [
        struct(
            when(has_predicate(axiom), concat(lit(premise), "subject")).alias("start"),
            concat(lit(conclusion), "object").alias("end"),
        )
        for axiom, premise, conclusion in _IMPLICATIONS
    ]
    return ontology.filter(~is_datatype_range).select(inline(array(*edges))).dropna()


def _strip_prefix(column: str, prefix: str) -> Column:
    return substr(column, lit(len(prefix) + 1))
