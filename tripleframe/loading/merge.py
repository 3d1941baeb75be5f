"""Merge statements into a store without inserting duplicates."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from tripleframe.functions.terms import blank_scope, fingerprint
from tripleframe.model import EXTENDED_COLUMNS, TERM_COLUMNS
from tripleframe.operators.joins import anti_join_large
from tripleframe.storage import materialize


class MergeResult(NamedTuple):
    store: DataFrame
    inserted: DataFrame


def merge_statements(
    store: DataFrame, incoming: DataFrame, target: str, mode: str = "errorifexists"
) -> MergeResult:
    """Write the unchanged ``store`` rows and the new statements from ``incoming`` to ``target``.

    Columns that exist only in the store are null in the inserted rows, except ``loaded_at``.
    """
    inserted = find_new_statements(store, incoming).withColumn("inserted", lit(True))
    if "loaded_at" in store.columns:
        now = current_timestamp().cast(store.schema["loaded_at"].dataType)
        inserted = inserted.withColumn("loaded_at", now)
    merged = store.withColumn("inserted", lit(False)).unionByName(
        inserted, allowMissingColumns=True
    )
    merged.write.mode(mode).partitionBy("inserted").parquet(target)
    written = store.sparkSession.read.schema(merged.schema).parquet(target)
    return MergeResult(
        written.drop("inserted"), written.filter("inserted").drop("inserted")
    )


def find_new_statements(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` statements not in ``store``, each with its minimum source.

    Statements are duplicates if all terms and kinds match; those with a blank node must also have
    the same source. Appending the result to the store's own table avoids copying the store.
    """
    statement_key = fingerprint(
        *TERM_COLUMNS, blank_scope("graph", "subject", "object")
    )
    deduplicated = materialize(
        incoming.groupBy(statement_key.alias("identity"), *TERM_COLUMNS).agg(
            F.min("source").alias("source")
        )
    )
    existing_keys = store.select(statement_key.alias("identity"))
    return anti_join_large(deduplicated, existing_keys, "identity").select(
        *EXTENDED_COLUMNS
    )
