"""Pre-write and post-write validation that prevents an export from publishing invalid RDF."""

import re

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from tripleframe.errors import DATA_ERROR, DataError, InvalidLineError
from tripleframe.functions.grammar import IRI_SCHEME, LANGUAGE_TAG
from tripleframe.mapping.model import Mapping, TermMap
from tripleframe.model import IRI, LITERAL
from tripleframe.sources.files import naming_lines, read_output
from tripleframe.syntaxes import NQUADS, TURTLE


def require_writable(statements: DataFrame, mapping: Mapping, syntax: str) -> DataFrame:
    """Validate the mapping for the output syntax and add runtime checks for data-dependent IRIs.

    An IRI whose template has a constant scheme needs no runtime check.
    """
    positions_to_check = set()
    for rule in mapping.rules:
        _require(rule.subject.kind != LITERAL, "a subject is a literal")
        _require(rule.predicate.kind == IRI, "a predicate is no IRI")
        tag = rule.object.language
        datatype = rule.object.datatype
        if rule.object.kind == LITERAL and tag is not None:
            _require(
                bool(re.fullmatch(LANGUAGE_TAG, tag)), f"'{tag}' is no language tag"
            )
        if syntax == TURTLE:
            continue
        if rule.object.kind == LITERAL and datatype is not None:
            _require(
                bool(re.match(IRI_SCHEME, datatype)), f"the IRI {datatype} is relative"
            )
        term_maps = [
            ("subject", rule.subject),
            ("predicate", rule.predicate),
            ("object", rule.object),
        ]
        if syntax == NQUADS:
            _require(
                all(graph.kind == IRI for graph in rule.graphs), "a graph is no IRI"
            )
            term_maps += [("graph", graph) for graph in rule.graphs]
        positions_to_check |= {
            position for position, term_map in term_maps if _may_be_relative(term_map)
        }
    for position in sorted(positions_to_check):
        term_col = col(position)
        is_iri = (
            lit(True) if position == "predicate" else col(f"{position}_kind") == IRI
        )
        error_expr = raise_error(
            format_string(f"{DATA_ERROR}: the IRI %s is relative", term_col)
        )
        validated_col = when(
            is_iri & ~term_col.rlike(f"^{IRI_SCHEME}"), error_expr
        ).otherwise(term_col)
        statements = statements.withColumn(position, validated_col)
    return statements


def require_readable(
    spark: SparkSession, path: str, syntax: str, expected_count: int
) -> None:
    """Raise :class:`DataError` unless a strict read of ``path`` has ``expected_count`` statements.

    This takes one parallel scan, which skips term extraction for line-based syntaxes.
    """
    try:
        with naming_lines(spark):
            actual_count = read_output(
                spark, path, file_type=syntax, columns=["subject"]
            ).count()
    except (InvalidLineError, SparkRuntimeException) as error:
        raise DataError(f"{DATA_ERROR}: the output cannot be read: {error}") from error
    _require(
        actual_count == expected_count,
        f"the output holds {actual_count} of {expected_count} statements",
    )


def _may_be_relative(term_map: TermMap) -> bool:
    first_part = term_map.parts[0]
    return term_map.kind == IRI and not (
        isinstance(first_part, str) and re.match(IRI_SCHEME, first_part)
    )


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise DataError(f"{DATA_ERROR}: {message}")
