"""Write statements as N-Triples, N-Quads or Turtle, in parallel and without a shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    get,
    lit,
    sort_array,
    transform,
    when,
)

from tripleframe import jvm
from tripleframe.functions.escapes import matches_fully
from tripleframe.functions.grammar import BLANK_LABEL, LANGUAGE_TAG
from tripleframe.functions.serialize import SerializedTerms, serialize_terms
from tripleframe.functions.terms import is_blank, is_literal
from tripleframe.operators.joins import estimate_size_bytes
from tripleframe.syntaxes import NQUADS, TURTLE, resolve_output_syntax

# Readers load a Turtle file whole, using about 10x its size in memory, so part files are kept
# to roughly 2-4 MB.
_CHUNK_BYTES = 256 * 2**10
_FEWEST_PASSAGES, _MOST_PASSAGES = 8, 16
# Most codecs are not splittable either. RDF is repetitive, so the fastest level compresses well.
_COMPRESSED_WRITE_OPTIONS = {
    "maxRecordsPerFile": 2**19,
    "zlib.compress.level": "BEST_SPEED",
}


def write_triples(
    statements: DataFrame,
    path: str,
    rdf_format: str | None = None,
    mode: str = "errorifexists",
    compression: str | None = None,
    escape_iris: bool = True,
) -> None:
    """Write statements to a directory of part files. The input must include the kind columns.

    The format is N-Triples unless ``rdf_format`` is ``nquads`` or ``turtle``; the path's extension
    is ignored. Only N-Quads preserves graphs. ``mode`` and ``compression`` are passed to Spark's
    writer. Disable ``escape_iris`` to save time when no IRI can contain an illegal character.
    """
    writer = serialize_statements(statements, rdf_format, escape_iris).write.mode(mode)
    if resolve_output_syntax(rdf_format) == TURTLE:
        writer = writer.option("maxRecordsPerFile", _chunks_per_file(statements))
    elif compression is not None:
        writer = writer.options(**_COMPRESSED_WRITE_OPTIONS)
    writer.text(path, compression, lineSep="\n")


def serialize_statements(
    statements: DataFrame, rdf_format: str | None = None, escape_iris: bool = True
) -> DataFrame:
    """Serialize statements to one text column. Any subset of the rows is a well-formed document."""
    syntax = resolve_output_syntax(rdf_format)
    serialized = serialize_terms(escape_iris)
    if syntax == TURTLE:
        return _subject_blocks(statements, serialized)
    terms = (
        serialized
        if syntax == NQUADS
        else (serialized.subject, serialized.predicate, serialized.object)
    )
    return statements.select(concat_ws(" ", *terms, lit(".")).alias("text"))


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of an output directory into the column ``line``."""
    return spark.read.text(path, lineSep="\n").toDF("line")


def _subject_blocks(statements: DataFrame, terms: SerializedTerms) -> DataFrame:
    """Serialize statements as Turtle subject blocks with full IRIs.

    Statements whose blank node labels or language tags are invalid in Turtle are dropped.

    Each row is a size-bounded chunk of consecutive statements, such as those from one source row or
    file. A subject with many statements therefore stays distributed and just spans more blocks.
    """
    language_tag = when(is_literal(), col("object_lang"))
    is_serializable = language_tag.isNull() | matches_fully(language_tag, LANGUAGE_TAG)
    for position in ("subject", "object"):
        is_serializable &= ~is_blank(position) | matches_fully(
            col(position), BLANK_LABEL
        )
    predicate_object = concat_ws(" ", terms.predicate, terms.object)
    rows = statements.filter(is_serializable).select(
        terms.subject.alias("subject"), predicate_object.alias("said")
    )

    def format_statement(row: Column, index: Column) -> Column:
        is_same_subject = row.subject == get("sorted", index - 1).subject
        block_start = concat(
            when(index > 0, " .\n").otherwise(""), row.subject, lit(" ")
        )
        return concat(
            when(is_same_subject, " ;\n    ").otherwise(block_start), row.said
        )

    chunks = jvm.batches(rows, _CHUNK_BYTES).select(sort_array("batch").alias("sorted"))
    blocks = array_join(transform("sorted", format_statement), "")
    return chunks.select(concat(blocks, lit(" .")).alias("text"))


def _chunks_per_file(statements: DataFrame) -> int:
    """Return the number of chunks per Turtle file.

    Small inputs get fewer chunks per file, so that whole-file reads can still use all cores.
    """
    estimated_bytes = estimate_size_bytes(statements)
    bytes_per_core = (
        estimated_bytes // statements.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(bytes_per_core // _CHUNK_BYTES, _FEWEST_PASSAGES), _MOST_PASSAGES)
