"""Serialize statement terms in N-Triples and N-Quads syntax, which is also valid in Turtle."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tripleframe.functions.escapes import escape_iri, escape_literal
from tripleframe.model import BLANK, LITERAL


class SerializedTerms(NamedTuple):
    subject: Column
    predicate: Column
    object: Column
    graph: Column


def serialize_terms(escape_iris: bool = True) -> SerializedTerms:
    """Return the serialized form of each term in a statement. A null graph stays null.

    A term is treated as an IRI unless its kind column says otherwise. If a literal has both a
    language tag and a datatype, only the language tag is written.
    """

    def format_iri(name: str) -> Column:
        return concat(
            lit("<"), escape_iri(col(name)) if escape_iris else name, lit(">")
        )

    def format_node(position: str) -> Column:
        blank_node = concat(lit("_:"), position)
        return when(col(f"{position}_kind") == BLANK, blank_node).otherwise(
            format_iri(position)
        )

    suffix = coalesce(
        concat(lit("@"), "object_lang"),
        concat(lit("^^"), format_iri("object_datatype")),
        lit(""),
    )
    literal = concat(lit('"'), escape_literal(col("object")), lit('"'), suffix)
    object_term = when(col("object_kind") == LITERAL, literal).otherwise(
        format_node("object")
    )
    return SerializedTerms(
        format_node("subject"),
        format_iri("predicate"),
        object_term,
        format_node("graph"),
    )
