"""Incrementally export a mapped table from a change data capture (CDC) feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, max_by, struct, when

from tripleframe.mapping.apply import map_rows
from tripleframe.mapping.model import Mapping
from tripleframe.model import TERM_COLUMNS
from tripleframe.sinks.files import write_triples
from tripleframe.storage import materialize, save_table


class Changeset(NamedTuple):
    """The merged table and the output directories for added and removed statements."""

    table: DataFrame
    added: str
    removed: str


def export_changeset(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    mapping: Mapping,
    target: str,
    mode: str = "errorifexists",
) -> Changeset:
    """Merge ``changes`` into ``table``, then write the result and the added and removed statements.

    If every subject depends only on the key, no other row can produce a changed row's statements,
    so only the changed rows are mapped and compared.
    """
    latest_changes = materialize(get_latest_changes(changes, key))
    merged_df = save_table(
        merge_changes(table, latest_changes, key), f"{target}/table", mode
    )
    snapshots = [table, merged_df]
    if all(rule.subject.columns == [key.upper()] for rule in mapping.rules):
        snapshots = [
            snapshot.join(latest_changes, key, "left_semi") for snapshot in snapshots
        ]
    old_df, new_df = (map_rows(snapshot, mapping) for snapshot in snapshots)
    diff_df = materialize(diff_statements(old_df, new_df))
    changeset = Changeset(
        merged_df, added=f"{target}/added.nt", removed=f"{target}/removed.nt"
    )
    write_triples(diff_df.filter("added"), changeset.added, mode=mode)
    write_triples(diff_df.filter("NOT added"), changeset.removed, mode=mode)
    return changeset


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest ``upsert`` or ``delete`` per key, by ``changed_at`` then ``change_id``."""
    order_columns = ["changed_at", "change_id"]
    value_columns = [
        name for name in changes.columns if name not in (key, *order_columns)
    ]
    return (
        changes.filter(col("op").isin("upsert", "delete"))
        .groupBy(key)
        .agg(max_by(struct(*value_columns), struct(*order_columns)).alias("change"))
        .select(key, "change.*")
    )


def merge_changes(table: DataFrame, latest_changes: DataFrame, key: str) -> DataFrame:
    """Apply one change per key. An upsert overwrites every column in the feed, even with null."""
    value_columns = [name for name in latest_changes.columns if name not in (key, "op")]
    change_structs = latest_changes.select(
        key, struct("op", *value_columns).alias("_change")
    )
    has_change = col("_change").isNotNull()
    updates = {
        name: when(has_change, col("_change")[name]).otherwise(col(name))
        for name in value_columns
    }
    return (
        table.join(change_structs, key, "full")
        .filter(~col("_change.op").eqNullSafe("delete"))
        .withColumns(updates)
        .select(*table.columns)
    )


def diff_statements(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct symmetric difference; ``added`` is true for statements in ``new_df``."""
    union_df = old_df.withColumn("added", lit(False)).unionByName(
        new_df.withColumn("added", lit(True))
    )
    return (
        union_df.groupBy(*TERM_COLUMNS)
        .agg(bool_and("added").alias("added"), bool_or("added").alias("in_new"))
        .filter("added OR NOT in_new")
        .drop("in_new")
    )
