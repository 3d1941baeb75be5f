"""Convert documents in any of the five supported syntaxes into one splittable N-Quads dump."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from tripleframe.functions.terms import is_blank, is_iri
from tripleframe.model import NODE_POSITIONS
from tripleframe.sinks.files import write_triples
from tripleframe.sources.documents import (
    EXPAND_PREFIX_OPTIONS,
    document_records,
    parse_documents,
    statement_records,
)
from tripleframe.storage import materialize, save_table
from tripleframe.syntaxes import NQUADS

WEB_SCHEMES = ("http://", "https://", "mailto:")


class ConversionResult(NamedTuple):
    dump: str
    unreadable_files: DataFrame
    set_aside: DataFrame


def convert_to_nquads(
    documents: DataFrame,
    target: str,
    mode: str = "errorifexists",
    schemes: Sequence[str] = WEB_SCHEMES,
) -> ConversionResult:
    """Write documents (``file_id``, ``path``, ``content``) as N-Quads under ``target``.

    Blank node labels are prefixed with the file id to avoid collisions between files. Statements
    with an IRI that matches none of ``schemes``, such as a relative IRI or an undeclared prefix,
    are quarantined in ``set_aside``.
    """
    parsed = parse_documents(
        documents.select("file_id", "path", "content"), EXPAND_PREFIX_OPTIONS
    )
    records = materialize(parsed.withColumn("absolute", _all_iris_start_with(schemes)))
    statements = statement_records(records)
    scoped_nodes = {
        position: when(
            is_blank(position), concat(lit("f"), "file_id", lit("_"), position)
        ).otherwise(col(position))
        for position in NODE_POSITIONS
    }
    dump_path = f"{target}/dump.nq"
    write_triples(
        statements.filter("absolute").withColumns(scoped_nodes), dump_path, NQUADS, mode
    )
    unreadable_files = (
        document_records(records).filter("error IS NOT NULL").drop("absolute")
    )
    return ConversionResult(
        dump_path,
        save_table(unreadable_files, f"{target}/unreadable_files", mode),
        save_table(
            statements.filter("NOT absolute").drop("absolute"),
            f"{target}/set_aside",
            mode,
        ),
    )


def _all_iris_start_with(schemes: Sequence[str]) -> Column:
    def is_allowed_iri(iri: Column) -> Column:
        return reduce(or_, map(iri.startswith, schemes), iri.isNull())

    iris = [when(is_iri(position), col(position)) for position in NODE_POSITIONS]
    return reduce(
        and_, map(is_allowed_iri, [*iris, col("predicate"), col("object_datatype")])
    )
