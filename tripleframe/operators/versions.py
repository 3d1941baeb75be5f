"""Compare consecutive versions of a fetched document."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, upper, when

from tripleframe.functions.terms import fingerprint, is_blank
from tripleframe.model import TRIPLE_COLUMNS
from tripleframe.operators.joins import splittable_join
from tripleframe.operators.ordering import add_row_number
from tripleframe.sources.documents import EXPAND_PREFIX_OPTIONS, parse_documents
from tripleframe.storage import materialize


def diff_versions(documents: DataFrame) -> DataFrame:
    """Count statements kept, added and removed between consecutive readable files of each origin.

    The comparison ignores syntax, graphs, order, duplicates and language tag case. Statements with
    a blank subject or object are excluded, because blank node labels are not stable across files.
    """
    fetched = documents.filter("origin IS NOT NULL")
    fetched = fetched.select("file_id", "origin", "fetched_at", "path", "content")
    statement_key = fingerprint(
        *TRIPLE_COLUMNS, "object_datatype", upper("object_lang")
    )
    records = materialize(
        parse_documents(fetched, EXPAND_PREFIX_OPTIONS)
        .filter(col("error").isNull() & ~is_blank("subject", "object"))
        .withColumn("statement", when(col("is_statement"), statement_key))
        .select("file_id", "origin", "fetched_at", "statement")
    )
    version_pairs = materialize(
        _pair_consecutive_versions(
            records.filter("statement IS NULL").drop("statement")
        )
    )

    # A file is the new version in its own diff and the old version in the next one.
    diff_sides = version_pairs.selectExpr(
        "file_id AS step",
        "stack(2, file_id, true, previous_file_id, false) AS (file_id, is_new)",
    )
    counts = (
        splittable_join(
            records.filter("statement IS NOT NULL"), diff_sides, ["file_id"]
        )
        .groupBy("step", "statement")
        .agg(bool_or("is_new").alias("in_new"), bool_or(~col("is_new")).alias("in_old"))
        .groupBy(col("step").alias("file_id"))
        .agg(
            expr("count_if(in_new AND in_old) AS kept"),
            expr("count_if(NOT in_old) AS added"),
            expr("count_if(NOT in_new) AS removed"),
        )
    )
    return version_pairs.join(counts, "file_id", "left").fillna(0)


def _pair_consecutive_versions(files: DataFrame) -> DataFrame:
    versions = add_row_number(files, "origin", ["fetched_at", "file_id"], "version")
    previous = versions.selectExpr(
        "origin", "version + 1 AS version", "file_id AS previous_file_id"
    )
    return versions.join(previous, ["origin", "version"]).select(
        "file_id", "previous_file_id"
    )
