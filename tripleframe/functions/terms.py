"""Filter conditions and key expressions over the columns of a statement table."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    nullif,
    sha2,
    substr,
    unhex,
    when,
)

from tripleframe.model import BLANK, IRI, LITERAL
from tripleframe.vocabulary import RDF_TYPE, XSD


def is_iri(*positions: str) -> Column:
    """Check whether all the given positions (``graph``, ``subject``, ``object``) hold IRIs."""
    return expr(" AND ".join(f"{position}_kind = '{IRI}'" for position in positions))


def is_blank(*positions: str) -> Column:
    """Check whether any of the given positions holds a blank node. Never returns null."""
    conditions = [
        f"{position}_kind <=> '{BLANK}'"
        for position in positions
        if position != "graph"
    ]
    if "graph" in positions:
        conditions.append(f"graph IS NOT NULL AND graph_kind <=> '{BLANK}'")
    return expr(" OR ".join(conditions))


def is_literal() -> Column:
    """Check whether the object is a literal."""
    return col("object_kind") == LITERAL


def has_predicate(*predicates: str) -> Column:
    return col("predicate").isin(*predicates)


def is_type_assertion(*classes: str) -> Column:
    """Match ``rdf:type`` statements for one of ``classes``, or for any class if none are given."""
    is_rdf_type = has_predicate(RDF_TYPE) & is_iri("object")
    return is_rdf_type & col("object").isin(*classes) if classes else is_rdf_type


def normalized_literal() -> dict[str, Column]:
    """Lowercase language tags and null out ``xsd:string`` so equivalent literals compare equal."""
    return {
        "object_lang": lower("object_lang"),
        "object_datatype": nullif("object_datatype", lit(XSD + "string")),
    }


def blank_scope(*positions: str) -> Column:
    """Return the row's source if any of the given positions holds a blank node, otherwise null.

    As a grouping key, it separates identical labels from different files while letting IRIs merge.
    """
    return when(is_blank(*positions), col("source"))


def global_label(position: str) -> Column:
    """Return a label for the blank node at ``position`` that is unique across sources."""
    return sha2(concat_ws("\n", "source", position), 256)


def node_id(position: str) -> Column:
    """Return a string key for the node at ``position``: its IRI or source-scoped blank label."""
    blank_id = concat_ws(" ", length("source"), "source", position)
    return when(is_blank(position), blank_id).otherwise(concat(lit("<"), position))


def node_iri(node: Column) -> Column:
    """Extract the IRI from a :func:`node_id`, or return null for a blank node."""
    return when(node.startswith("<"), substr(node, lit(2)))


def fingerprint(*values: Column | str) -> Column:
    """Return a null-safe, 32-byte SHA-256 hash of a tuple of strings.

    Shuffling or storing the hash instead of the strings avoids transferring long literals.
    """
    # Neither byte occurs in valid UTF-8.
    separator = expr("string(X'FF')")
    null_marker = expr("string(X'FE')")
    parts = (coalesce(value, null_marker) for value in values)
    return unhex(sha2(call_function("concat_ws", separator, *parts), 256))
