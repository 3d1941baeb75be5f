"""Read RDF files from any file system that Spark supports."""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, lit, substr

from tripleframe.errors import (
    INVALID_SYNTAX,
    UNKNOWN_FILE_TYPE,
    UNREADABLE_FILE,
    FileTypeError,
    InvalidLineError,
    NoFilesError,
)
from tripleframe.model import EXTENDED_COLUMNS, STATEMENT_COLUMNS, TERM_COLUMNS
from tripleframe.operators.joins import splittable_join
from tripleframe.sources.documents import (
    MISSING_CONTENT,
    ReadOptions,
    statements_or_fail,
)
from tripleframe.sources.lines import find_invalid_files, line_statements
from tripleframe.sources.listing import list_data_files, list_files
from tripleframe.sources.pieces import split_files, parse_chunks, decompress_large_files
from tripleframe.sources.splits import resolve_line_numbers, read_lines
from tripleframe.storage import (
    materialize,
    materialize_with_metrics,
    select_materialized_columns,
    qualify_path,
    release,
)
from tripleframe.syntaxes import (
    LINE_SYNTAXES,
    NESTED_SYNTAXES,
    RDFXML,
    infer_codec,
    get_logical_path,
    infer_syntax,
)

PIECE_BYTES = 32 * 2**20

# Estimated cost of opening a file and minimum work per task, both in bytes read.
_OPEN_COST = 2**14
_MIN_TASK_BYTES = 2**20
# Splits are assigned round-robin, so several per task balance out short end-of-file splits.
_SPLITS_PER_TASK = 8
# A chunked file is parsed twice, which only pays off once it is this many tasks' worth of work.
_WHOLE_READ_FACTOR = 4

_SPLIT_ERROR_PATTERN = re.compile(
    rf"{INVALID_SYNTAX} in (.+?) at line (\d+) after byte (\d+): (.*?)(?: SQLSTATE: \w+)?$",
    re.M,
)


def read_triples(
    spark: SparkSession,
    path: str,
    *,
    strict_parsing: bool = True,
    prefix_expansion: bool = False,
    file_type: str | None = None,
    columns: Sequence[str] | None = None,
    extended: bool = False,
    committed_only: bool = False,
    count_ahead: bool = True,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Read a file, directory or glob pattern into a DataFrame of statements, keeping duplicates.

    strict_parsing: fail on any malformed statement, reporting its file and line. If false, allow
        spaces in IRIs and skip other malformed input. Invalid RDF/XML fails in either mode.
    prefix_expansion: expand prefixed names in Turtle and TriG to full IRIs.
    file_type: parse every file with this syntax instead of inferring it from the extension.
    columns: the columns to return, in order. Defaults to the six statement columns.
    extended: add the three kind columns, which writers need, and ``source`` to the default columns.
    committed_only: read only files committed by a Spark job; see ``list_data_files``.
    count_ahead: in strict mode, count the lines of a line-based file before splitting it, so errors
        have line numbers. If false, it is read once and :func:`naming_lines` counts on failure.
    piece_bytes: maximum chunk size for Turtle, TriG and RDF/XML files. Does not affect the result.
    """
    options = ReadOptions(
        strict_parsing, prefix_expansion, file_type, recover=not strict_parsing
    )
    if columns is None:
        columns = EXTENDED_COLUMNS if extended else STATEMENT_COLUMNS
    listing = list_data_files(spark, path, committed_only).filter("left_out IS NULL")
    files = RdfFiles(
        listing, lambda name: infer_syntax(name, file_type), decompress=True
    )
    files.require_any(path)
    files.require_known_syntaxes()
    statement_dfs = []
    if files.holds(*LINE_SYNTAXES):
        lines = files.lines(count_ahead and strict_parsing, tolerant=False)
        statement_dfs.append(line_statements(lines, strict_parsing))
    if files.holds(*NESTED_SYNTAXES):
        term_columns = [name for name in TERM_COLUMNS if name in columns] or ["subject"]
        statement_dfs.append(
            statements_or_fail(files.records(options, term_columns, piece_bytes))
        )
    projected_dfs = (
        df.withColumnRenamed("path", "source").select(*columns) for df in statement_dfs
    )
    return reduce(DataFrame.union, projected_dfs)


def read_output(spark: SparkSession, output_dir: str, **options) -> DataFrame:
    """Read a writer's committed output from a directory in a single pass."""
    return read_triples(
        spark, output_dir, committed_only=True, count_ahead=False, **options
    )


@contextmanager
def naming_lines(spark: SparkSession) -> Iterator[None]:
    """Re-raise a split-relative syntax error as an ``InvalidLineError`` with its file line number.

    In a strict read without ``count_ahead``, the failing task only knows the line's position within
    its split. The preceding splits are counted in parallel after the failure, so valid files never
    incur the cost of line numbering.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if (match := _SPLIT_ERROR_PATTERN.search(str(error))) is None:
            raise
        file, split_line, split_start, text = match.groups()
        schema = (
            "file string, size long, path string, split_start long, split_line long"
        )
        error_df = spark.createDataFrame(
            [(file, int(split_start), file, int(split_start), int(split_line))], schema
        )
        file_head = RdfFiles(error_df, decompress=True)
        line_no = (
            file_head.with_line_numbers(error_df.drop("file", "size")).first().line_no
        )
        raise InvalidLineError(file, line_no, text) from error


class RdfFiles:
    """A file listing with each ``syntax`` inferred from the file name.

    Only aggregates are collected to the driver. Paths are absolute unless ``relative_to`` names a
    base directory. With ``decompress``, the compression suffix selects a codec and is ignored when
    inferring the syntax.
    """

    def __init__(
        self,
        listing: DataFrame,
        syntax: Callable[[Column], Column] = infer_syntax,
        relative_to: str | None = None,
        decompress: bool = False,
    ):
        self._spark = listing.sparkSession
        file = col("file")
        root = (
            "" if relative_to is None else qualify_path(self._spark, relative_to) + "/"
        )
        self.table = listing.select(
            "file",
            "size",
            substr(file, lit(len(root) + 1)).alias("path"),
            syntax(get_logical_path(file) if decompress else file).alias("syntax"),
            (infer_codec(file) if decompress else lit(None).cast("string")).alias(
                "codec"
            ),
        )
        self._totals = _totals(self.table)

    @classmethod
    def matching(cls, spark: SparkSession, pattern: str, **options) -> "RdfFiles":
        files = cls(list_files(spark, pattern), **options)
        files.require_any(pattern)
        return files

    def holds(self, *syntaxes: str | None) -> bool:
        return not self._totals.keys().isdisjoint(syntaxes)

    def require_any(self, pattern: str) -> None:
        if not self._totals:
            raise NoFilesError(f"No files found matching: {pattern}")

    def require_known_syntaxes(self) -> None:
        if self.holds(None):
            example_path = self._totals[None].first_path
            raise FileTypeError(
                f"{UNKNOWN_FILE_TYPE} for {example_path}. Name it with file_type"
            )

    def lines(
        self, numbered: bool = True, tolerant: bool = True, sized: bool = False
    ) -> DataFrame:
        """Read the N-Triples and N-Quads files with ``read_lines``.

        If ``sized``, each row includes its file's listed size as ``file_size``.
        """
        files = self._of(LINE_SYNTAXES)
        if sized:
            files = files.withColumn("file_size", col("size"))
        num_tasks, split_bytes = self._splitting(LINE_SYNTAXES)
        count_ahead = (
            numbered and _max_file_size(self._totals, LINE_SYNTAXES) > split_bytes
        )
        return read_lines(files, split_bytes, num_tasks, tolerant, count_ahead)

    def failing_dumps(self) -> DataFrame:
        """Materialize the line-based files that fail strict parsing; see ``find_invalid_files``.

        Valid files are read once. Preceding lines are only counted for errors after the first split.
        """
        columns = ["path", "syntax", "error", "error_line"]
        invalid_df = find_invalid_files(self.lines(numbered=False))
        materialized_df, (later_split_errors,) = materialize_with_metrics(
            invalid_df, count_if(col("split_start") > 0)
        )
        if not later_split_errors:
            return select_materialized_columns(materialized_df, *columns)
        numbered_df = self.with_line_numbers(materialized_df).withColumn(
            "error_line", col("line_no")
        )
        result_df = materialize(numbered_df.select(*columns))
        release(materialized_df)
        return result_df

    def with_line_numbers(self, positions: DataFrame) -> DataFrame:
        """Add the file-level ``line_no`` for each ``path``, ``split_start`` and ``split_line``."""
        num_tasks, split_bytes = self._splitting(list(self._totals))
        joined_df = positions.join(self.table.select("path", "file", "codec"), "path")
        return resolve_line_numbers(joined_df, split_bytes, num_tasks)

    def records(
        self,
        options: ReadOptions,
        columns: Sequence[str] = TERM_COLUMNS,
        piece_bytes: int = PIECE_BYTES,
        sized: bool = False,
    ) -> DataFrame:
        """Parse the Turtle, TriG and RDF/XML files into ``parse_documents`` records.

        A rejected file yields one error record and no statements. If ``sized``, each record
        includes its file's listed size as ``file_size``.
        """
        files, totals = self._of(NESTED_SYNTAXES), self._totals
        num_tasks, task_bytes = self._share(totals, NESTED_SYNTAXES, PIECE_BYTES)
        # Align blocks to even offsets so that they never split a UTF-16 code unit.
        block_bytes = 2 * math.ceil(min(piece_bytes, task_bytes) / 2)
        max_unsplit_bytes = max(
            block_bytes, min(piece_bytes, _WHOLE_READ_FACTOR * task_bytes)
        )
        if any(totals[syntax].compressed for syntax in totals.keys() & NESTED_SYNTAXES):
            files = decompress_large_files(files, max_unsplit_bytes, num_tasks)
            num_tasks, _ = self._share(
                totals := _totals(files), NESTED_SYNTAXES, PIECE_BYTES
            )
        if _max_file_size(totals, NESTED_SYNTAXES) > max_unsplit_bytes:
            num_cores = self._spark.sparkContext.defaultParallelism
            num_tasks = max(num_tasks, num_cores)
            large_files = files.filter(col("size") > max_unsplit_bytes)
            has_xml = _max_file_size(totals, [RDFXML]) > max_unsplit_bytes
            # Splitting takes several passes; cap its task count, as small-file tasks would be empty.
            (num_blocks,) = large_files.agg(
                F.sum(ceil(col("size") / block_bytes))
            ).first()
            chunks = split_files(
                large_files,
                options,
                block_bytes,
                min(num_tasks, max(num_blocks, num_cores)),
                has_xml,
            )
            small_files = files.filter(col("size") <= max_unsplit_bytes)
            files = chunks.unionByName(small_files, allowMissingColumns=True)
        if sized:
            # Decompression overwrites the listed size. Joining it back here costs one row per chunk.
            listed_sizes = self._of(NESTED_SYNTAXES).selectExpr(
                "path", "size AS file_size"
            )
            files = splittable_join(files, listed_sizes, ["path"])
        records = parse_chunks(files.repartition(num_tasks), options, columns)
        return records.replace(MISSING_CONTENT, UNREADABLE_FILE, "error")

    def _of(self, syntaxes: Sequence[str]) -> DataFrame:
        return self.table.filter(col("syntax").isin(*syntaxes))

    def _splitting(self, syntaxes: Sequence[str]) -> tuple[int, int]:
        """Return the task count and split size in bytes for reading these files line by line."""
        max_partition_bytes = (
            self._spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        num_tasks, task_bytes = self._share(self._totals, syntaxes, max_partition_bytes)
        return num_tasks, math.ceil(task_bytes / min(num_tasks, _SPLITS_PER_TASK))

    def _share(
        self, totals: dict, syntaxes: Sequence[str], max_task_bytes: int
    ) -> tuple[int, int]:
        """Return the task count and bytes per task, mirroring Spark's file scan planning."""
        total_bytes = sum(totals[syntax].work for syntax in totals.keys() & syntaxes)
        bytes_per_core = math.ceil(
            total_bytes / self._spark.sparkContext.defaultParallelism
        )
        task_bytes = min(max_task_bytes, max(bytes_per_core, _MIN_TASK_BYTES))
        return max(math.ceil(total_bytes / task_bytes), 1), task_bytes


def _max_file_size(totals: dict, syntaxes: Sequence[str]) -> int:
    return max(
        (totals[syntax].largest for syntax in totals.keys() & syntaxes), default=0
    )


def _totals(files: DataFrame) -> dict:
    summaries = files.groupBy("syntax").agg(
        F.sum(col("size") + _OPEN_COST).alias("work"),
        F.max("size").alias("largest"),
        count("codec").alias("compressed"),
        F.min("path").alias("first_path"),
    )
    return {row.syntax: row for row in summaries.collect()}
