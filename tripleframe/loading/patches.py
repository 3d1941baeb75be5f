"""Apply a change feed of statement additions and deletions.

A patch has a ``patch_id``, an ``op`` (``A`` or ``D``), an N-Quads ``line`` and ``changed_at``. Only
the latest patch per statement is applied, so out-of-order and duplicate delivery are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tripleframe.functions.terms import fingerprint, is_blank
from tripleframe.loading.quarantine import LoadResult, RoutingColumns
from tripleframe.model import IRI, STATEMENT_COLUMNS
from tripleframe.operators.joins import (
    anti_join_large,
    split_by_bloom_filter,
    splittable_join,
)
from tripleframe.sources.lines import STATEMENT, parse_lines
from tripleframe.storage import materialize, materialize_with_count, release, save_table
from tripleframe.syntaxes import NQUADS

PATCH_KEY = (*STATEMENT_COLUMNS, "object_kind")
PATCH_ROUTING = RoutingColumns(
    statements=(*PATCH_KEY, "present", "patch_id", "changed_at"),
    quarantine=("patch_id", "op", "line", "changed_at", "reason"),
)
PATCH_SOURCE = "patch"


def apply_patches(
    store: DataFrame, patches: DataFrame, target: str, mode: str = "errorifexists"
) -> LoadResult:
    """Write the patched store and the quarantined patches under ``target``.

    A deletion removes every copy of its statement. An addition inserts one row unless the statement
    already exists. A Bloom filter limits the shuffle to store rows that may match a patch.
    """
    valid_patches, quarantine = route_patches(patches, f"{target}/patches", mode)
    statement_key = fingerprint(*PATCH_KEY)
    latest_patches, patch_count = materialize_with_count(
        get_latest_patches(valid_patches)
    )
    keyed_patches = latest_patches.withColumn("identity", statement_key)
    candidates, unaffected = split_by_bloom_filter(
        store, latest_patches, PATCH_KEY, patch_count
    )
    candidates = materialize(candidates)

    # Blank node labels are scoped to their source file, so no patch can match these rows.
    has_blank_node = is_blank("graph", "subject", "object")
    keyed_candidates = candidates.withColumn(
        "identity",
        when(has_blank_node, fingerprint(*PATCH_KEY, "source")).otherwise(
            statement_key
        ),
    )
    deleted_keys = keyed_patches.filter("NOT present").select("identity")
    retained = splittable_join(
        keyed_candidates, deleted_keys, ["identity"], "left_anti"
    )
    inserted = anti_join_large(
        keyed_patches.filter("present"), keyed_candidates, "identity"
    ).withColumns(
        {
            "graph_kind": when(col("graph").isNotNull(), IRI),
            "subject_kind": lit(IRI),
            "source": lit(PATCH_SOURCE),
            "loaded_at": col("changed_at"),
        }
    )
    patched = retained.unionByName(inserted, allowMissingColumns=True).select(
        *store.columns
    )
    statements = save_table(unaffected.union(patched), f"{target}/store", mode)
    release(latest_patches, candidates)
    return LoadResult(statements, quarantine)


def route_patches(
    patches: DataFrame, target: str, mode: str = "errorifexists"
) -> LoadResult:
    """Parse the patches once and write the valid and invalid ones to separate partitions."""
    reason = (
        when(~col("op").isin("A", "D").eqNullSafe(True), "unknown_op")
        .when(col("verdict") != STATEMENT, col("verdict"))
        .when(is_blank("graph", "subject", "object"), "blank_node")
    )
    parsed = parse_lines(patches.withColumn("syntax", lit(NQUADS)))
    validated = parsed.withColumns({"reason": reason, "present": col("op") == "A"})
    return PATCH_ROUTING.write(validated, col("reason").isNull(), target, mode)


def get_latest_patches(usable: DataFrame) -> DataFrame:
    """Return the latest patch per statement by ``changed_at``, breaking ties by ``patch_id``."""
    latest = F.max(struct("changed_at", "patch_id", "present")).alias("latest")
    return (
        usable.groupBy(*PATCH_KEY)
        .agg(latest)
        .select(*PATCH_KEY, "latest.present", "latest.patch_id", "latest.changed_at")
    )
