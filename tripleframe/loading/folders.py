"""Validate a directory of RDF files or load it into a statement table.

Every file matching the pattern is accounted for, and a bad file never fails the job. With
``decompress``, the syntax is inferred as in ``read_triples``: from the extension before the
compression suffix for compressed files, and from the directory's extension for Spark part files.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tripleframe.errors import NOT_RDF_XML, UNKNOWN_FILE_TYPE, UNREADABLE_FILE
from tripleframe.loading.quarantine import LoadResult, RoutingColumns
from tripleframe.model import TERM_COLUMNS
from tripleframe.sources import lines
from tripleframe.sources.documents import EXPAND_PREFIX_OPTIONS
from tripleframe.sources.files import PIECE_BYTES, RdfFiles
from tripleframe.syntaxes import LINE_SYNTAXES, NESTED_SYNTAXES, infer_dump_syntax

_DUMP_ROUTING = RoutingColumns(("source", *TERM_COLUMNS), ("source", "line_no", "line"))
_CRAWL_ROUTING = RoutingColumns(
    ("source", *TERM_COLUMNS), ("source", "error", "error_line")
)


def load_dumps(
    spark: SparkSession,
    root: str,
    pattern: str,
    target: str,
    mode: str = "errorifexists",
    decompress: bool = False,
) -> LoadResult:
    """Load the ``.nt`` and ``.nq`` files matching ``pattern`` under ``root``.

    Lines are parsed independently. Spaces in IRIs are allowed, and otherwise malformed lines are
    quarantined. A null line in the quarantine marks where reading a file failed. Other file types
    are ignored. Lines are parsed once and never shuffled.
    """
    files = RdfFiles.matching(
        spark,
        f"{root}/{pattern}",
        syntax=infer_dump_syntax,
        relative_to=root,
        decompress=decompress,
    )
    return _DUMP_ROUTING.write(
        parse_statement_lines(files.lines()), is_loadable_line(), target, mode
    )


def load_crawl(
    spark: SparkSession,
    root: str,
    pattern: str,
    target: str,
    mode: str = "errorifexists",
    decompress: bool = False,
    piece_bytes: int = PIECE_BYTES,
) -> LoadResult:
    """Load the files matching ``pattern`` under ``root``, inferring syntax from the extension.

    Each file is parsed strictly, with prefixes expanded, and loaded all-or-nothing. Unreadable
    files are quarantined with their ``error`` and ``error_line``.
    """
    files = RdfFiles.matching(
        spark, f"{root}/{pattern}", relative_to=root, decompress=decompress
    )
    records = parse_crawl_records(files, piece_bytes=piece_bytes).withColumnRenamed(
        "path", "source"
    )
    return _CRAWL_ROUTING.write(records, col("error").isNull(), target, mode)


def validate_folder(
    spark: SparkSession, root: str, pattern: str = "*", decompress: bool = False
) -> DataFrame:
    """Parse each file strictly and return its ``path`` and any ``error`` and ``error_line``.

    XML is only checked for well-formedness. No data is loaded.
    """
    files = RdfFiles.matching(
        spark, f"{root}/{pattern}", relative_to=root, decompress=decompress
    )
    errors = parse_crawl_records(files, columns=()).filter(col("error") != NOT_RDF_XML)
    return files.table.join(errors, "path", "left").select(
        "path", "error", "error_line"
    )


def parse_crawl_records(
    files: RdfFiles,
    columns: Sequence[str] = TERM_COLUMNS,
    piece_bytes: int = PIECE_BYTES,
    line_by_line: bool = False,
    sized: bool = False,
) -> DataFrame:
    """Return the statements of readable files and an ``error`` record for each unreadable file.

    If ``columns`` is empty, statements are omitted. With ``line_by_line``, a malformed line in a
    dump is skipped without rejecting the file, as in :func:`load_dumps`. With ``sized``, each
    statement includes its file's size from the listing as ``file_size``.
    """
    extra_columns = ["file_size"] if sized else []
    read_dump_lines = partial(files.lines, numbered=False, sized=sized)
    unknown_files = files.table.filter("syntax IS NULL").withColumn(
        "error", lit(UNKNOWN_FILE_TYPE)
    )
    null_strings = {name: lit(None).cast("string") for name in columns}
    null_longs = {
        name: lit(None).cast("long") for name in ("error_line", *extra_columns)
    }
    record_dfs = [unknown_files.withColumns(null_strings | null_longs)]
    if files.holds(*NESTED_SYNTAXES):
        nested_records = files.records(
            EXPAND_PREFIX_OPTIONS, columns, piece_bytes, sized
        )
        record_dfs.append(nested_records.filter("is_statement OR error IS NOT NULL"))
    if files.holds(*LINE_SYNTAXES) and line_by_line:
        is_truncated = col("line").isNull()
        line_records = lines.parse_lines(read_dump_lines()).filter(
            is_loadable_line() | is_truncated
        )
        record_dfs.append(
            line_records.withColumn("error", when(is_truncated, UNREADABLE_FILE))
        )
    elif files.holds(*LINE_SYNTAXES):
        invalid_dumps = files.failing_dumps()
        record_dfs.append(invalid_dumps)
        if columns:
            record_dfs.append(
                lines.valid_file_statements(read_dump_lines(), invalid_dumps)
            )
    records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), record_dfs
    )
    return records.select(
        "path", "syntax", "error", "error_line", *columns, *extra_columns
    )


def parse_statement_lines(dump_lines: DataFrame) -> DataFrame:
    """Parse dump lines, drop blank and comment lines, and rename ``path`` to ``source``."""
    parsed = lines.parse_lines(dump_lines).filter(col("verdict") != lines.EMPTY)
    return parsed.withColumnRenamed("path", "source")


def is_loadable_line() -> Column:
    """Return a condition matching parsed lines that yield a statement in a lenient load."""
    return col("verdict").isin(*lines.LENIENT_ACCEPTED_VERDICTS)
