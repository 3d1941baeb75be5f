from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from tests.llm.corpora import create_corpus_df, edge_case_rows, random_text, split_words
from tests.support import row_multiset, physical_plan, read_table_rows
from tripleframe.llm import jobs
from tripleframe.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix

SOURCES = ["hot"] * 12 + ["B", "B", "B", "a", "b", "b", "é", None, "\U0001f600", "～"]
ROWS = [
    (i, random_text(i, i % 37), SOURCES[i % len(SOURCES)]) for i in range(900)
] + edge_case_rows()
ROWS += [(1000, None, "silent")]


def exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, remaining_budget, targets = (
        dict(zip(sorted_sources, cycle([5, 2, 1]))),
        Fraction(3, 2) * sizes.total(),
        {},
    )
    while True:
        shares = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_matches_targets(plan, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    expected = [(i, len(split_words(text)), sizes[source]) for i, text, source in rows]
    assert row_multiset(
        (r.doc_id, r["size"], r.source_size) for r in plan
    ) == row_multiset(expected)
    for source, target in exact_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            r.target == pytest.approx(float(target)) and 0 <= r.copies <= 2
            for r in source_rows
        )
        max_doc_size = max(row["size"] for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max_doc_size / 2


def test_mix_matches_plan_and_plan_meets_targets(spark):
    documents_df = create_corpus_df(spark, ROWS)
    plan = plan_mix(documents_df, jobs.TRAINING_MIX).collect()
    assert_matches_targets(plan, ROWS)
    mixed_df = mix_sources(documents_df.repartition(5), jobs.TRAINING_MIX)
    assert mixed_df.columns == documents_df.columns and "Python" not in physical_plan(
        mixed_df
    )
    expected = [(row.doc_id, row["size"]) for row in plan for _ in range(row.copies)]
    assert row_multiset(
        (row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()
    ) == row_multiset(expected)


def test_source_with_duplicate_rows_meets_target(spark):
    rows = [(1, random_text(1, 10), "a")] * 1000 + [
        (i, random_text(i, 10), "a") for i in range(2, 22)
    ]
    documents_df = create_corpus_df(spark, rows).withColumn(
        "note", monotonically_increasing_id() % 3
    )
    assert_matches_targets(plan_mix(documents_df, jobs.TRAINING_MIX).collect(), rows)
    mixed_rows = row_multiset(
        mix_sources(documents_df, jobs.TRAINING_MIX).select("doc_id", "note")
    )
    repartitioned_mix_df = mix_sources(
        documents_df.repartition(7), jobs.TRAINING_MIX
    ).select("doc_id", "note")
    assert (
        mixed_rows.total() == 1530 and row_multiset(repartitioned_mix_df) == mixed_rows
    )


def test_mix_does_not_shuffle_text(spark, data_dir):
    mixed_df = mix_sources(
        spark.read.parquet(f"{data_dir}/documents.parquet"), jobs.TRAINING_MIX
    )
    assert "partitioning" not in physical_plan(mixed_df)


def test_named_weights_cap_at_max_epochs_when_budget_exceeds_capacity(spark):
    config = MixConfig(named_weights({"a": 1, None: 3}), budget=50, max_epochs=3)
    plan = plan_mix(create_corpus_df(spark, ROWS), config).filter("size > 0").collect()
    assert all(row.copies == (3 if row.source in ("a", None) else 0) for row in plan)


def test_empty_input_returns_no_rows(spark):
    assert not plan_mix(create_corpus_df(spark, []), jobs.TRAINING_MIX).collect()


def test_job_meets_targets(spark, data_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_table_rows(data_dir, "documents")
    ]
    assert_matches_targets(jobs.source_mix(spark, data_dir).collect(), rows)
