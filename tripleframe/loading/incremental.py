"""Incremental loads for a growing crawl. Documents are parsed as in ``load_crawl``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tripleframe.loading.batches import Batch, BatchLog
from tripleframe.model import TERM_COLUMNS, string_schema
from tripleframe.operators.joins import splittable_join
from tripleframe.sources.documents import (
    EXPAND_PREFIX_OPTIONS,
    document_records,
    parse_documents,
)
from tripleframe.storage import materialize

_RECORDS = "records"
_STATEMENTS = f"{_RECORDS}/is_statement=true"


class ResumableLoader:
    """A statement table with a manifest of processed files, so that no file is loaded twice."""

    _MANIFEST = "path string, syntax string, status string, error string, statements long, run int"

    def __init__(self, spark: SparkSession, root: str):
        self._log = BatchLog(spark, root)

    def run(self, documents: DataFrame, run: int) -> None:
        """Load the ``documents`` (``path``, ``content``) that are not yet in the manifest."""
        self.record(*self.write_statements(documents, run))

    def write_statements(
        self, documents: DataFrame, run: int
    ) -> tuple[Batch, DataFrame]:
        """Stage a run's statements. They are not visible until :meth:`record` commits them."""
        documents = documents.select("path", "content")
        if self._log.committed():
            # Anti-join on paths first to avoid shuffling file contents when few files are new.
            new_paths = materialize(
                documents.select("path").join(self.manifest(), "path", "left_anti")
            )
            documents = documents.join(new_paths, "path", "left_semi")
        batch = self._log.begin(run)
        records = batch.write(
            _RECORDS,
            parse_documents(documents, EXPAND_PREFIX_OPTIONS),
            ("is_statement",),
        )
        return batch, document_records(records)

    def record(self, batch: Batch, files: DataFrame) -> None:
        """Add ``files`` to the manifest and commit it atomically with the staged statements."""
        batch.write("manifest", files.withColumn("run", lit(batch.number)))
        self._log.commit(batch)

    def manifest(self) -> DataFrame:
        """Return the syntax, status, error, statement count and run number for each path."""
        return self._log.read("manifest", self._MANIFEST, self._log.committed())

    def statements(self) -> DataFrame:
        schema = string_schema("path", *TERM_COLUMNS)
        stored = self._log.read(_STATEMENTS, schema, self._log.committed())
        return stored.withColumnRenamed("path", "source")

    def verified_manifest(self) -> DataFrame:
        """Return the manifest with ``statements`` counts recomputed from the table."""
        counts = self.statements().groupBy(col("source").alias("path")).count()
        joined = self.manifest().join(counts, "path", "left")
        return joined.withColumn("statements", coalesce("count", lit(0))).drop("count")


class OriginTable:
    """A merge-on-read statement table containing the latest readable document for each origin.

    Each batch appends its documents' statements and the latest version per origin. Reads filter to
    the current versions, so replacing an origin rewrites no data. Only :meth:`compact` does.
    """

    _VERSIONS = "origin string, fetched_at timestamp_ntz, file_id long"

    def __init__(self, spark: SparkSession, root: str):
        self._log = BatchLog(spark, root)

    def upsert(self, documents: DataFrame) -> None:
        """Upsert documents with ``origin``, ``fetched_at``, ``file_id``, ``path`` and ``content``.

        Only documents newer than the stored version are parsed, so replaying a batch is idempotent.
        """
        version = struct("fetched_at", "file_id")
        incoming = documents.filter("origin IS NOT NULL").selectExpr(
            "origin",
            "CAST(fetched_at AS timestamp_ntz) AS fetched_at",
            "CAST(file_id AS long) AS file_id",
            "path",
            "content",
        )
        stored_versions = materialize(
            self.versions().select("origin", version.alias("held"))
        )
        updates = splittable_join(incoming, stored_versions, ["origin"], "left").filter(
            col("held").isNull() | (version > col("held"))
        )
        batch = self._log.begin(self._log.last_number() + 1)
        parsed = parse_documents(updates.drop("held"), EXPAND_PREFIX_OPTIONS)
        records = batch.write(_RECORDS, parsed, ("is_statement",))
        batch.write(
            "versions",
            _get_latest_versions(document_records(records).filter("error IS NULL")),
        )
        self._log.commit(batch)

    def compact(self) -> None:
        """Write a snapshot without superseded versions, so that reads can skip older batches."""
        batch = self._log.begin(self._log.last_number() + 1, snapshot=True)
        batch.write(_STATEMENTS, self.statements())
        batch.write("versions", self.versions())
        self._log.commit(batch)

    def versions(self) -> DataFrame:
        """Return each origin's current ``fetched_at`` and ``file_id``, including empty files."""
        return _get_latest_versions(
            self._log.read("versions", self._VERSIONS, self._log.current())
        )

    def statements(self) -> DataFrame:
        schema = f"origin string, file_id long, {string_schema(*TERM_COLUMNS)}"
        stored = self._log.read(_STATEMENTS, schema, self._log.current())
        current = splittable_join(stored, self.versions(), ["file_id"], "left_semi")
        return current.select(*stored.columns)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = F.max(struct("fetched_at", "file_id")).alias("newest")
    return versions.groupBy("origin").agg(latest_version).select("origin", "newest.*")
