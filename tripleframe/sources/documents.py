"""Parse RDF documents, one per row, into statements.

Every function takes a DataFrame with ``path`` and ``content`` columns. An optional ``syntax``
column overrides the file extension; other columns are passed through. Documents are scanned once
and parsed in Arrow batches. The same functions support batch and streaming input. The only shuffles
are of directives and chunks of large documents, when extracting declarations in batch mode.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    posexplode,
    raise_error,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tripleframe.errors import (
    INVALID_SYNTAX,
    NOT_RDF_XML,
    UNKNOWN_FILE_TYPE,
    XML_PARSING_ERROR,
)
from tripleframe.model import TERM_COLUMNS
from tripleframe.operators.joins import repartition_for_compute
from tripleframe.sources import directives
from tripleframe.sources.elements import parse_chunk
from tripleframe.sources.nquads import parse_nquads
from tripleframe.sources.parsed import Context, decode
from tripleframe.sources.rdfxml import NotRdfError, parse_rdfxml
from tripleframe.sources.turtle import parse_turtle
from tripleframe.syntaxes import (
    LINE_SYNTAXES,
    NQUADS,
    RDFXML,
    TRIG,
    TURTLE,
    resolve_input_syntax,
    infer_syntax,
)

MISSING_CONTENT = "No content"

# Per-document parse report: the error, the line of the first error, the number of statements
# parsed and the number of malformed lines or sections skipped.
_REPORT_FIELDS = (
    StructField("error", StringType()),
    StructField("error_line", LongType()),
    StructField("statements", LongType()),
    StructField("skipped", LongType()),
)
REPORT_COLUMNS = tuple(field.name for field in _REPORT_FIELDS)

# Parser inputs: the content and, for a chunk of a large document, its context in that document.
_TEXT_COLUMNS = ("content", "context", "is_last")
_ROWS_PER_BATCH = 20_000


@dataclass(frozen=True)
class ReadOptions:
    """Options for parsing RDF text.

    strict_parsing: if false, allow spaces in IRIs and drop malformed lines individually.
    prefix_expansion: expand declared prefixed names in Turtle and TriG to full IRIs.
    file_type: parse all input with this syntax, regardless of file extension.
    recover: skip malformed sections of Turtle and TriG instead of rejecting the document.
    distinct_labels: rewrite blank node labels so that they cannot collide within a document.
    """

    strict_parsing: bool = True
    prefix_expansion: bool = False
    file_type: str | None = None
    recover: bool = False
    distinct_labels: bool = False

    def __post_init__(self):
        if self.file_type is not None:
            resolve_input_syntax(self.file_type)


DEFAULT_READ_OPTIONS = ReadOptions()
EXPAND_PREFIX_OPTIONS = ReadOptions(prefix_expansion=True)


def parse_documents(
    documents: DataFrame,
    options: ReadOptions = DEFAULT_READ_OPTIONS,
    columns: Sequence[str] = TERM_COLUMNS,
) -> DataFrame:
    """Return one record per statement and one per document, distinguished by ``is_statement``.

    Every record includes its document's ``syntax`` and report columns. Statement records populate
    ``columns``; if ``columns`` is empty, only document records are returned.
    """
    if options.file_type is not None or "syntax" not in documents.columns:
        documents = documents.withColumn(
            "syntax", infer_syntax(col("path"), options.file_type)
        )
    binary_df = documents.withColumn("content", col("content").cast("binary"))
    schema = record_schema(binary_df.schema, columns)
    return binary_df.mapInArrow(
        partial(parse_batches, options=options, columns=columns), schema
    )


def record_schema(input_schema: StructType, columns: Sequence[str]) -> StructType:
    """Return the output schema of :func:`parse_batches` for the given input schema."""
    return StructType(
        [
            *(field for field in input_schema if field.name not in _TEXT_COLUMNS),
            *_REPORT_FIELDS,
            *(StructField(name, StringType()) for name in columns),
            StructField("is_statement", BooleanType()),
        ]
    )


def document_statements(
    documents: DataFrame,
    options: ReadOptions = DEFAULT_READ_OPTIONS,
    columns: Sequence[str] = TERM_COLUMNS,
) -> DataFrame:
    """Return one row per statement in readable documents, replacing ``content`` with ``columns``."""
    return statement_records(parse_documents(documents, options, columns))


def check_documents(
    documents: DataFrame, options: ReadOptions = DEFAULT_READ_OPTIONS
) -> DataFrame:
    """Return one row per document, with its ``syntax``, ``status`` and report columns."""
    return document_records(parse_documents(documents, options, columns=()))


def document_declarations(
    documents: DataFrame, max_unsplit_bytes: int = 2**20, piece_statements: int = 1000
) -> DataFrame:
    """Return one row per prefix or base directive in well-formed Turtle and TriG documents.

    Each row has the directive's 1-based ``position``, ``kind``, ``prefix`` and ``iri``. In batch
    mode, documents larger than ``max_unsplit_bytes`` are distributed across tasks in chunks of
    ``piece_statements`` statements. Neither setting affects the result. Documents are scanned once.
    """
    syntax = (
        col("syntax") if "syntax" in documents.columns else infer_syntax(col("path"))
    )
    turtle_df = documents.filter(
        syntax.isin(TURTLE, TRIG) & col("content").isNotNull()
    ).select(
        struct(*documents.drop("content").columns).alias("carried"),
        col("content").cast("binary"),
        (syntax == TRIG).alias("graphs"),
    )
    if documents.isStreaming:
        outlines = _add_outline(turtle_df, col("content"))
    else:
        outlines = _outline_in_chunks(turtle_df, max_unsplit_bytes, piece_statements)
    tokens = col("landmarks")
    is_valid = col("is_sound") & directives.blocks_are_well_formed(tokens)
    declarations = posexplode(when(is_valid, directives.declared(tokens)))
    declarations_df = outlines.select(
        "carried", declarations.alias("place", "declared")
    )
    return declarations_df.selectExpr(
        "carried.*", "place + 1L AS position", "declared.*"
    )


def _add_outline(df: DataFrame, content: Column) -> DataFrame:
    """Add each chunk's outline: structural tokens (``landmarks``) and validity (``is_sound``).

    A chunk may end inside a graph block, and starts inside one if its first token closes a block.
    """

    @arrow_udf("boolean")
    def validate_chunks(
        contents: pa.Array, trig_flags: pa.Array, in_block_flags: pa.Array
    ) -> pa.Array:
        chunks = zip(contents, trig_flags.to_pylist(), in_block_flags.to_pylist())
        results = (
            parse_turtle(
                decode(text.as_py()), Context(in_block=in_block), False, graphs=is_trig
            )
            for text, is_trig, in_block in chunks
        )
        return pa.array([not result.refused for result in results], pa.bool_())

    # Use a generator so the tokens are extracted once, however often the column is referenced.
    tokens = explode(
        array(directives.extract_structural_tokens(content.cast("string")))
    )
    is_valid = validate_chunks(content, "graphs", get("landmarks", 0).eqNullSafe("}"))
    return df.withColumn("landmarks", tokens).withColumn("is_sound", is_valid)


def _outline_in_chunks(
    df: DataFrame, max_unsplit_bytes: int, piece_statements: int
) -> DataFrame:
    """Build each document's outline by merging the outlines of its chunks.

    The first chunk, which is the whole of a small document, is processed in the scan task so its
    content is not shuffled. The remaining chunks are processed after a shuffle.
    """
    content = col("content")
    empty_bytes = lit(b"")
    is_first = col("piece") == 0
    key_columns = ["carried", "graphs", "digest", "is_whole"]
    is_unsplit = length(content) <= max_unsplit_bytes
    chunks = when(is_unsplit, array(content)).otherwise(
        directives.split_after_statements(content, piece_statements)
    )
    keyed_df = df.withColumns({"digest": sha2(content, 256), "is_whole": is_unsplit})
    chunks_df = keyed_df.select(
        *key_columns, posexplode(chunks).alias("piece", "content")
    )
    outline = struct("piece", "landmarks", "is_sound")
    scanned_df = _add_outline(
        chunks_df, when(is_first, content).otherwise(empty_bytes)
    ).select(
        *key_columns,
        "piece",
        when(is_first, outline).alias("first"),
        when(is_first, empty_bytes).otherwise(content).alias("content"),
    )
    # Duplicates of a small document stay spread across partitions. Duplicates that do share a group
    # each contribute one first chunk, so counting those restores the number of copies.
    return (
        _add_outline(repartition_for_compute(scanned_df), content)
        .groupBy(
            *key_columns, when(col("is_whole"), spark_partition_id()).alias("task")
        )
        .agg(
            sort_array(collect_set(coalesce("first", outline))).alias("outlines"),
            count("first").alias("copies"),
        )
        .selectExpr(
            "carried",
            "flatten(outlines.landmarks) AS landmarks",
            "array_min(outlines.is_sound) AS is_sound",
            "explode(sequence(1, copies))",
        )
    )


def statement_records(records: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_documents` to statement records."""
    return records.filter("is_statement").drop("is_statement", *REPORT_COLUMNS)


def document_records(records: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_documents` to document records and add a ``status``."""
    error = col("error")
    status = (
        when(error.isNull(), "loaded")
        .when(error == MISSING_CONTENT, "missing")
        .when(error == UNKNOWN_FILE_TYPE, "unknown_type")
        .otherwise("malformed")
    )
    documents = records.filter("NOT is_statement").drop("is_statement", *TERM_COLUMNS)
    return documents.withColumn("status", status)


def statements_or_fail(records: DataFrame) -> DataFrame:
    """Like :func:`statement_records`, but any action on the result fails on an unreadable document."""
    location = concat_ws(" at line ", "path", "error_line")
    failure = raise_error(concat_ws(" in ", "error", location))
    statement = array(struct(*statement_records(records).columns))
    validated = when(col("error").isNotNull(), failure).when(
        col("is_statement"), statement
    )
    return records.select(inline(validated))


def turtle_settings(syntax: str, options: ReadOptions) -> dict[str, bool]:
    return {
        "graphs": syntax == TRIG,
        "allow_spaces": not options.strict_parsing,
        "expand_prefixes": options.prefix_expansion,
        "recover": options.recover,
        "distinct_labels": options.distinct_labels,
    }


def parse_batches(
    batches: Iterable[pa.RecordBatch], options: ReadOptions, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Parse the Arrow batches of one partition for :func:`parse_documents`."""
    null_terms = (None,) * len(TERM_COLUMNS)
    for batch in batches:
        input_columns = [name for name in _TEXT_COLUMNS if name in batch.schema.names]
        passthrough = batch.drop_columns(input_columns)
        offset, reports, doc_indices, rows = 0, [], [], []
        for index, document in enumerate(
            batch.select(["syntax", *input_columns]).to_pylist()
        ):
            statements, error, error_line, skipped = _parse_document(
                options, **document
            )
            records = [null_terms, *statements] if columns else [null_terms]
            reports.append((error, error_line, len(statements), skipped))
            doc_indices += [index - offset] * len(records)
            rows += records
            if len(rows) >= _ROWS_PER_BATCH or index == batch.num_rows - 1:
                documents = _append_report_columns(
                    passthrough.slice(offset, len(reports)), reports
                )
                yield from _record_batches(documents, doc_indices, rows, columns)
                offset = index + 1
                reports = []
                doc_indices = []
                rows = []


def _append_report_columns(
    documents: pa.RecordBatch, reports: list[tuple]
) -> pa.RecordBatch:
    for name, values in zip(REPORT_COLUMNS, zip(*reports)):
        data_type = pa.string() if name == "error" else pa.int64()
        documents = documents.append_column(name, pa.array(values, data_type))
    return documents


def _record_batches(
    documents: pa.RecordBatch,
    doc_indices: list[int],
    rows: list[tuple],
    columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield bounded-size batches that pair each row with its document, per ``doc_indices``."""
    subject_index = TERM_COLUMNS.index("subject")
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        batch_slice = slice(start, start + _ROWS_PER_BATCH)
        batch, batch_rows = documents.take(doc_indices[batch_slice]), rows[batch_slice]
        for name in columns:
            values = list(map(itemgetter(TERM_COLUMNS.index(name)), batch_rows))
            batch = batch.append_column(name, pa.array(values, pa.string()))
        is_statement = pa.array([row[subject_index] is not None for row in batch_rows])
        yield batch.append_column("is_statement", is_statement)


def _parse_document(
    options: ReadOptions,
    syntax: str | None,
    content: bytes | None,
    context: str = "[]",
    is_last: bool = True,
) -> tuple[list[tuple], str | None, int | None, int]:
    """Parse a document and return its rows, error, error line and number of skipped sections."""
    if content is None:
        return [], MISSING_CONTENT, None, 0
    if syntax is None:
        return [], UNKNOWN_FILE_TYPE, None, 0
    start_context = Context(*json.loads(context))
    if syntax == RDFXML:
        try:
            if start_context.counters or not is_last:
                rows = parse_chunk(
                    content, start_context, is_last, options.distinct_labels
                )
            else:
                rows = parse_rdfxml(content, options.distinct_labels)
        except NotRdfError:
            return [], NOT_RDF_XML, None, 0
        return (
            ([], XML_PARSING_ERROR, None, 0) if rows is None else (rows, None, None, 0)
        )
    text = decode(content)
    if syntax in LINE_SYNTAXES:
        result = parse_nquads(
            text, graphs=syntax == NQUADS, strict=options.strict_parsing
        )
    else:
        result = parse_turtle(
            text, start_context, is_last, **turtle_settings(syntax, options)
        )
    error = INVALID_SYNTAX if result.refused else None
    return result.rows, error, result.error_line, result.skipped
