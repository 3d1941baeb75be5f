"""Export tables as RDF files, and validate or run a table of export requests."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import arrays_overlap, col, count, lit, when

from tripleframe.errors import (
    DATA_ERROR,
    DataError,
    ExportError,
    InvalidMappingError,
    MappingNotFoundError,
    MappingParseError,
    NoMappingError,
    OutputFormatError,
    QueryError,
)
from tripleframe.loading.batches import BatchLog
from tripleframe.mapping.apply import map_rows, map_tables, read_logical_table
from tripleframe.mapping.audit import PARSE_PROBLEMS, audit_mappings
from tripleframe.mapping.model import FULL, INSIDE_OUT, LogicalTable, Mapping
from tripleframe.mapping.reader import parse_mapping
from tripleframe.mapping.writable import require_readable, require_writable
from tripleframe.sinks.files import write_triples
from tripleframe.storage import read_small_file
from tripleframe.syntaxes import resolve_output_syntax, resolve_output_syntax_column


class MappingFile(NamedTuple):
    """A mapping file's path and contents; ``text`` is ``None`` if the file does not exist."""

    path: str | None
    text: str | None


class Export(NamedTuple):
    """A validated export request: the parsed mapping, including its mode, and the output syntax.

    ``statements`` holds the output statement count once the output has been verified.
    """

    mapping: Mapping
    syntax: str
    statements: int | None = None


class JobResult(NamedTuple):
    """The result of a stored request. Failed jobs have a ``message`` instead of output details."""

    job_name: str
    outcome: str
    folder: str | None = None
    syntax: str | None = None
    message: str | None = None
    statements: int | None = None


def export_triples(
    spark: SparkSession,
    query: DataFrame | str | None,
    target: str,
    mapping: str | MappingFile | None = None,
    rdf_format: str | None = None,
    ignore_non_fatal_errors: bool = True,
    *,
    natural_literals: bool = False,
    mode: str = "errorifexists",
    compression: str | None = None,
    verify: bool = False,
) -> Export:
    """Apply the R2RML file ``mapping`` and write the statements to the ``target`` directory.

    A mapping without logical tables is applied to ``query``, a DataFrame or SQL string. A mapping
    with logical tables reads those and ignores ``query``. The request is validated before any data
    is read or written. A term that the syntax cannot represent, such as a relative IRI in
    N-Triples, fails the export. Use Spark's ``overwrite`` save mode to replace an earlier export.
    Set ``compression`` (e.g. ``gzip``) for large exports, as RDF text is many times the size of
    the source tables.

    With ``verify``, the output is read back in strict mode and its statement count must match the
    number mapped. :func:`run_requests` does this before committing an output.
    """
    if verify and mode in ("append", "ignore"):
        raise ValueError("Only an export that has its folder to itself can be verified")
    if not isinstance(mapping, MappingFile):
        mapping = read_mapping_file(spark, mapping)
    export = check_export(mapping, rdf_format, ignore_non_fatal_errors)
    if export.mapping.mode == FULL:
        statements = map_tables(spark, export.mapping, natural_literals)
    else:
        statements = map_rows(
            _resolve_query(spark, query), export.mapping, natural_literals
        )
    statements = require_writable(statements, export.mapping, export.syntax)
    observation = Observation()
    if verify:
        statements = statements.observe(observation, count("*").alias("statements"))
    escape_iris = export.mapping.may_need_iri_escapes
    write_triples(statements, target, export.syntax, mode, compression, escape_iris)
    if verify:
        export = export._replace(**observation.get)
        require_readable(spark, target, export.syntax, export.statements)
    return export


def read_mapping_file(spark: SparkSession, path: str | None) -> MappingFile:
    content = read_small_file(spark, path) if path else None
    return MappingFile(
        path, None if content is None else content.decode(errors="replace")
    )


def load_mapping(spark: SparkSession, path: str) -> Mapping:
    """Read and validate a mapping file."""
    return check_export(read_mapping_file(spark, path)).mapping


def check_export(
    mapping: MappingFile,
    rdf_format: str | None = None,
    ignore_non_fatal_errors: bool = True,
) -> Export:
    """Validate an export request, raising an :class:`ExportError` for the first failed check."""
    if mapping.path is None:
        raise NoMappingError("An R2RML export requires a 'mapping' option")
    if mapping.text is None:
        raise MappingNotFoundError(f"R2RML mapping file not found: {mapping.path}")
    return Export(
        parse_mapping(mapping.text, ignore_non_fatal_errors),
        resolve_output_syntax(rdf_format),
    )


def preflight(requests: DataFrame) -> DataFrame:
    """Return each stored request's :func:`check_export` ``outcome`` and its ``output_format``.

    The outcome of a valid request is its mapping mode. Null options fall back to their defaults.
    """
    mappings = requests.select("job_name", "mapping_path", "mapping_text")
    registry = mappings.toDF("mapping_id", "path", "content")
    audit_df = audit_mappings(registry).withColumnRenamed("mapping_id", "job_name")
    has_parse_error = arrays_overlap("problems", lit(list(PARSE_PROBLEMS)))
    syntax = resolve_output_syntax_column(col("rdf_format"))
    error_outcome = (
        when(col("mapping_path").isNull(), NoMappingError.outcome)
        .when(col("mapping_text").isNull(), MappingNotFoundError.outcome)
        .when(
            ~col("ignore_non_fatal_errors") & has_parse_error, MappingParseError.outcome
        )
        .when(~col("is_valid") & ~col("inside_out"), InvalidMappingError.outcome)
        .when(syntax.isNull(), OutputFormatError.outcome)
    )
    return requests.join(audit_df, "job_name").select(
        "job_name",
        error_outcome.when(col("inside_out"), INSIDE_OUT)
        .otherwise(FULL)
        .alias("outcome"),
        when(error_outcome.isNull(), syntax).alias("output_format"),
    )


def run_requests(
    requests: DataFrame, root: str, concurrency: int = 4
) -> list[JobResult]:
    """Run each stored request as a separate export into the job's directory under ``root``.

    Requests are job definitions, so they are collected to the driver; the exported data stays on
    the executors. Jobs run concurrently to keep the cluster busy, and one failure does not stop
    the others.

    Each run writes a new version of the job's output and verifies it before committing, after which
    ``current_output`` returns it. A failed run deletes its files and leaves the previous version
    current, so every committed directory is readable regardless of the mapping.
    """
    spark = requests.sparkSession

    def run_job(request: Row) -> JobResult:
        job_name = request.job_name
        try:
            with _job_version_log(spark, root, job_name).next_snapshot() as version:
                mapping, syntax, statement_count = export_triples(
                    spark,
                    request.source_query,
                    version.folder,
                    MappingFile(request.mapping_path, request.mapping_text),
                    request.rdf_format,
                    request.ignore_non_fatal_errors is not False,
                    verify=True,
                )
        except ExportError as error:
            return JobResult(job_name, error.outcome, message=str(error))
        except Exception as error:
            # Requests contain user-supplied SQL and mappings, so they can raise any exception.
            outcome = _classify_error(error).outcome
            return JobResult(
                job_name, outcome, message=f"{outcome.replace('_', ' ')}: {error}"
            )
        return JobResult(
            job_name, mapping.mode, version.folder, syntax, statements=statement_count
        )

    with ThreadPoolExecutor(concurrency) as pool:
        return list(
            pool.map(
                inheritable_thread_target(spark)(run_job), requests.toLocalIterator()
            )
        )


def current_output(spark: SparkSession, root: str, job_name: str) -> str | None:
    """Return the directory of a job's latest successful export, or ``None`` if there is none."""
    return next(
        (
            version.folder
            for version in _job_version_log(spark, root, job_name).current()
        ),
        None,
    )


def _job_version_log(spark: SparkSession, root: str, job_name: str) -> BatchLog:
    return BatchLog(spark, f"{root}/job-{quote(job_name, safe='')}")


def _classify_error(error: Exception) -> type[ExportError]:
    """Map an exception to an :class:`ExportError` type.

    Spark raises typed exceptions for query errors; unwrapped ones come from storage or the cluster.
    """
    if DATA_ERROR in str(error):
        return DataError
    return QueryError if isinstance(error, PySparkException) else ExportError


def _resolve_query(spark: SparkSession, query: DataFrame | str | None) -> DataFrame:
    if query is None:
        raise QueryError(
            "R2RML query error: a mapping without logical tables needs a query"
        )
    if isinstance(query, str):
        return read_logical_table(spark, LogicalTable(query, is_query=True))
    return query
