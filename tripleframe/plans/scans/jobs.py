"""Read the dump lines and the crawled documents. ``source`` is always the file's path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripleframe.errors import NOT_RDF_XML
from tripleframe.model import STATEMENT_COLUMNS
from tripleframe.operators.canonical import document_digests
from tripleframe.operators.versions import diff_versions
from tripleframe.plans.tables import read_table
from tripleframe.sources.documents import (
    DEFAULT_READ_OPTIONS,
    EXPAND_PREFIX_OPTIONS,
    ReadOptions,
    check_documents,
    document_declarations,
    document_statements,
    parse_documents,
)
from tripleframe.sources.lines import (
    check_line_files,
    line_statements,
    rejected_lines,
    valid_file_statements,
)
from tripleframe.syntaxes import (
    NESTED_SYNTAXES,
    NQUADS,
    NTRIPLES,
    RDFXML,
    TRIG,
    TURTLE,
    infer_syntax,
)


def scan_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the N-Triples dumps that have no malformed lines."""
    return _select_with_source(
        valid_file_statements(_read_by_syntax(spark, data_dir, "dump_lines", NTRIPLES))
    )


def scan_nquads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the N-Quads dumps that have no malformed lines, keeping each statement's graph."""
    return _select_with_source(
        valid_file_statements(_read_by_syntax(spark, data_dir, "dump_lines", NQUADS))
    )


def scan_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each dump file passes strict parsing, and where its first error occurs."""
    return check_line_files(read_table(spark, data_dir, "dump_lines"))


def scan_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dump line rejected by strict parsing, so that its publisher can fix it."""
    rejected = rejected_lines(read_table(spark, data_dir, "dump_lines"))
    return rejected.select("path", "line_no", "reason", "line")


def scan_turtle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed Turtle documents without expanding prefixed names."""
    return _parse_statements(
        _read_by_syntax(spark, data_dir, "rdf_files", TURTLE), DEFAULT_READ_OPTIONS
    )


def scan_trig(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed TriG documents, keeping the label of each statement's graph block."""
    return _parse_statements(
        _read_by_syntax(spark, data_dir, "rdf_files", TRIG), DEFAULT_READ_OPTIONS
    )


def scan_rdfxml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed RDF/XML documents."""
    return _parse_statements(
        _read_by_syntax(spark, data_dir, "rdf_files", RDFXML), DEFAULT_READ_OPTIONS
    )


def scan_expand_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Turtle and TriG with full IRIs, so that files with different prefixes can be joined."""
    return _parse_statements(
        _read_by_syntax(spark, data_dir, "rdf_files", TURTLE, TRIG),
        EXPAND_PREFIX_OPTIONS,
    )


def scan_prefix_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefix and base declarations needed to resolve names in Turtle and TriG files."""
    declarations = document_declarations(read_table(spark, data_dir, "rdf_files"))
    return declarations.selectExpr(
        "file_id", "position", "path AS source", "kind", "prefix", "iri"
    )


def scan_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the whole crawl, allowing spaces in IRIs and skipping malformed dump lines."""
    return _parse_statements(
        read_table(spark, data_dir, "rdf_files"), ReadOptions(strict_parsing=False)
    )


def scan_lenient_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid statement of the Turtle and TriG documents, recovering from parse errors.

    Each row includes the number of ``skipped`` segments in its file and the first error's line.
    A malformed file with no recoverable statements produces one row with null terms.
    """
    options = ReadOptions(strict_parsing=False, recover=True)
    documents = _read_by_syntax(spark, data_dir, "rdf_files", TURTLE, TRIG)
    return (
        parse_documents(documents, options, STATEMENT_COLUMNS)
        .filter("is_statement OR (skipped > 0 AND statements = 0)")
        .selectExpr(
            "path AS source",
            *STATEMENT_COLUMNS,
            "skipped",
            "error_line AS first_bad_line"
        )
    )


def scan_strict_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed Turtle, TriG and RDF/XML documents with their parse errors."""
    results = check_documents(
        _read_by_syntax(spark, data_dir, "rdf_files", *NESTED_SYNTAXES)
    )
    malformed = results.filter("status = 'malformed'").filter(
        col("error") != NOT_RDF_XML
    )
    return malformed.select("path", "error", "error_line")


def scan_file_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which documents parse as Turtle, regardless of extension, to find mislabelled files."""
    documents = (
        read_table(spark, data_dir, "rdf_files").select("path", "content").dropna()
    )
    return check_documents(documents, ReadOptions(file_type="ttl")).selectExpr(
        "path",
        "error IS NULL AS readable",
        "if(error IS NULL, statements, NULL) AS statements",
    )


def scan_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the language and predicate of all dumps and documents, still validating all input."""
    columns = ("object_lang", "predicate")
    dumps = line_statements(
        read_table(spark, data_dir, "dump_lines"), strict_parsing=False
    )
    documents = read_table(spark, data_dir, "rdf_files").select("path", "content")
    crawl = document_statements(documents, EXPAND_PREFIX_OPTIONS, columns)
    return dumps.select(*columns).union(crawl.select(*columns))


def diff_document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed statements in each new version of a document."""
    return diff_versions(read_table(spark, data_dir, "rdf_files"))


def canonical_graph_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a digest of each document's graph, independent of syntax and blank node labels."""
    return document_digests(read_table(spark, data_dir, "rdf_files"))


def _read_by_syntax(
    spark: SparkSession, data_dir: str, table_name: str, *syntaxes: str
) -> DataFrame:
    return read_table(spark, data_dir, table_name).filter(
        infer_syntax(col("path")).isin(*syntaxes)
    )


def _parse_statements(documents: DataFrame, options: ReadOptions) -> DataFrame:
    contents = documents.select("path", "content")
    return _select_with_source(
        document_statements(contents, options, STATEMENT_COLUMNS)
    )


def _select_with_source(statements: DataFrame) -> DataFrame:
    return statements.selectExpr("path AS source", *STATEMENT_COLUMNS)
