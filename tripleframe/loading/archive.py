"""Index an archive of RDF files in place so that lookups can skip irrelevant files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from tripleframe.loading.folders import parse_crawl_records
from tripleframe.loading.quarantine import OUTCOME, LoadResult, RoutingColumns
from tripleframe.model import TERM_COLUMNS, string_schema
from tripleframe.sources.files import RdfFiles
from tripleframe.storage import materialize, qualify_path

LOOKUP_TERMS = ("graph", "predicate", "subject")
_ROUTING = RoutingColumns(
    ("path", "graph", "predicate", "statements", "min_subject", "max_subject", "size"),
    ("path", "error", "error_line"),
)
_SCHEMA = (
    string_schema(
        "path", "graph", "predicate", "min_subject", "max_subject", "error", OUTCOME
    )
    + ", statements long, size long, error_line long"
)


class ArchiveIndex:
    """Data-skipping index of the files under ``archive``, stored in the ``table`` directory.

    Both can be on any Spark-supported filesystem. Paths are relative to ``archive``, so the index
    stays valid if the archive is mounted elsewhere, as long as its files do not change.

    N-Triples and N-Quads are indexed line by line, as in ``load_dumps``. Files in other syntaxes
    are indexed all-or-nothing, with prefixes expanded, as in ``load_crawl``.
    """

    def __init__(
        self, spark: SparkSession, archive: str, table: str, decompress: bool = False
    ):
        self._spark = spark
        self._archive = qualify_path(spark, archive)
        self._table = table
        self._naming = {"relative_to": archive, "decompress": decompress}

    def build(self, pattern: str = "*", mode: str = "errorifexists") -> "ArchiveIndex":
        """Index the files matching ``pattern`` and write the result with Spark save ``mode``.

        Only the three lookup terms are extracted, and they are partially aggregated before the
        single shuffle. Each record carries its file size to avoid a join with the file listing.
        """
        files = RdfFiles.matching(
            self._spark, f"{self._archive}/{pattern}", **self._naming
        )
        file_stats = (
            parse_crawl_records(files, LOOKUP_TERMS, line_by_line=True, sized=True)
            .withColumnRenamed("file_size", "size")
            .groupBy("path", "size", "graph", "predicate", "error", "error_line")
            .agg(
                count("*").alias("statements"),
                F.min("subject").alias("min_subject"),
                F.max("subject").alias("max_subject"),
            )
        )
        _ROUTING.write(file_stats, col("error").isNull(), self._table, mode)
        return self

    def entries(self) -> DataFrame:
        """Return statement counts and subject ranges per ``path``, ``graph`` and ``predicate``."""
        return self._stored().statements.drop("size")

    def unreadable(self) -> DataFrame:
        """Return the ``path``, ``error`` and ``error_line`` of each unreadable file."""
        return self._stored().quarantine

    def files(self, **terms: str | None) -> DataFrame:
        """Return the ``path`` and ``size`` of the candidate files for a :meth:`lookup`."""
        if unknown_terms := terms.keys() - LOOKUP_TERMS:
            raise ValueError(
                f"The index does not know {', '.join(sorted(unknown_terms))}"
            )
        conditions = (_may_contain(term, value) for term, value in terms.items())
        matching_entries = reduce(
            DataFrame.where, conditions, self._stored().statements
        )
        return matching_entries.select("path", "size").distinct()

    def lookup(
        self, columns: Sequence[str] = TERM_COLUMNS, **terms: str | None
    ) -> DataFrame:
        """Return the ``path`` and ``columns`` of statements matching the given terms.

        ``graph``, ``predicate`` and ``subject`` are all optional. ``graph=None`` selects the
        default graph.
        """
        file = concat(lit(f"{self._archive}/"), "path").alias("file")
        files = RdfFiles(
            materialize(self.files(**terms).select(file, "size")), **self._naming
        )
        required_columns = [
            name for name in TERM_COLUMNS if name in {"subject", *columns, *terms}
        ]
        records = parse_crawl_records(
            files, required_columns, line_by_line=True
        ).filter("error IS NULL")
        conditions = (col(name).eqNullSafe(value) for name, value in terms.items())
        return reduce(DataFrame.where, conditions, records).select("path", *columns)

    def _stored(self) -> LoadResult:
        return _ROUTING.split(self._spark.read.schema(_SCHEMA).parquet(self._table))


def _may_contain(term: str, value: str | None) -> Column:
    if term == "subject":
        return lit(value).between(col("min_subject"), col("max_subject"))
    return col(term).eqNullSafe(value)
