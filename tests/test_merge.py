"""Tests for merging graphs: aggregates on edge-case rows and shuffle volume."""

from collections import defaultdict
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import (
    row_multiset,
    track_spark_jobs,
    quad,
    shuffle_write_metrics,
    store,
)
from tripleframe.operators.joins import split_hot_keys
from tripleframe.operators.normalize import merge_graphs

NUM_ROWS = 60_000


def numbered_statements(spark, subject_expr: str, source_expr: str):
    """Build a store of ``NUM_ROWS`` rows with subject and source as SQL expressions over ``id``."""
    constants = store(spark, [quad("s", "p", "o")]).first().asDict()
    columns = {name: lit(value).cast("string") for name, value in constants.items()} | {
        "subject": expr(f"string({subject_expr})"),
        "source": expr(f"string({source_expr})"),
        "loaded_at": lit(constants["loaded_at"]).cast("timestamp_ntz"),
    }
    return spark.range(0, NUM_ROWS, 1, 4).withColumns(columns).drop("id")


def reference_merge(rows) -> list[tuple]:
    occurrences_by_key = defaultdict(list)
    for _, s, p, o, datatype, lang, _, s_kind, o_kind, source, loaded_at in rows:
        scope = source if "bnode" in (s_kind, o_kind) else None
        key = s, p, o, datatype, lang and lang.lower(), s_kind, o_kind, scope
        occurrences_by_key[key].append((source, loaded_at))
    return [
        (
            *key,
            len(occurrences),
            len({source for source, _ in occurrences} - {None}),
            min((timestamp for _, timestamp in occurrences if timestamp), default=None),
        )
        for key, occurrences in occurrences_by_key.items()
    ]


@pytest.mark.parametrize("other_statements", [0, 30_000])
def test_aggregates_handle_nulls_and_duplicates_in_small_and_large_inputs(
    spark, other_statements
):
    source_groups = [[None], [None, None], ["b", None, "a", "b", ""], ["a", "a"], ["a"]]
    rows = []
    for subject, value, lang in product(
        ["s", "_:b", None], ['"', None], [None, "en", "EN"]
    ):
        for n, sources in enumerate(source_groups):
            for index, source in enumerate(sources):
                loaded_at = datetime(2025, 1, 9 - index) if index % 2 else None
                row = quad(subject, f"p{n}", value, lang=lang, source=source)
                rows.append((*row[:-1], loaded_at))
    rows += [quad(f"s{n}", "p", "o") for n in range(other_statements)]
    assert row_multiset(merge_graphs(store(spark, rows)).collect()) == row_multiset(
        reference_merge(rows)
    )


def test_merging_empty_store_returns_no_rows(spark):
    merged_df = merge_graphs(store(spark, []))
    assert merged_df.collect() == []
    aggregate_dtypes = [
        ("copies", "bigint"),
        ("sources", "bigint"),
        ("first_loaded", "timestamp_ntz"),
    ]
    assert merged_df.dtypes[-3:] == aggregate_dtypes


def test_each_statement_is_shuffled_once(spark):
    statements_df = numbered_statements(spark, "id div 2", "id % 2")
    with track_spark_jobs(spark) as jobs:
        totals = row_multiset(merge_graphs(statements_df).select("copies", "sources"))
    assert totals == {(2, 2): NUM_ROWS // 2}
    assert shuffle_write_metrics(spark, jobs)[0] < 1.1 * NUM_ROWS


def test_hot_key_duplicates_are_pre_aggregated_before_shuffle(spark):
    statements_df = numbered_statements(spark, "if(id % 3 = 0, -1, id)", "id % 10")
    with track_spark_jobs(spark) as jobs:
        totals = row_multiset(merge_graphs(statements_df).select("copies", "sources"))
    assert totals == {(NUM_ROWS // 3, 10): 1, (1, 1): 2 * NUM_ROWS // 3}
    assert shuffle_write_metrics(spark, jobs)[0] < 0.8 * NUM_ROWS


@pytest.mark.parametrize("common", ["-1", "NULL"])
def test_split_hot_keys_isolates_hot_key_without_losing_rows(spark, common):
    df = spark.range(NUM_ROWS).selectExpr(f"if(id % 5 = 0, {common}, id) AS key")
    hot_rows, other_rows = map(row_multiset, split_hot_keys(df, ["key"]))
    assert hot_rows + other_rows == row_multiset(df) and not hot_rows & other_rows
    assert max(other_rows.values()) == 1 and hot_rows.total() < 0.21 * NUM_ROWS
