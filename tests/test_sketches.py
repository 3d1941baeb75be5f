"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import EX, quad, store, read_table_rows
from tripleframe.operators import sketches
from tripleframe.plans.profiles import jobs


def assert_overlaps(overlaps_df, subjects_by_graph: dict[str, set]):
    estimates = {(a, b): overlap for a, b, overlap in overlaps_df.collect()}
    assert estimates
    for a, b in combinations(sorted(subjects_by_graph), 2):
        jaccard = len(subjects_by_graph[a] & subjects_by_graph[b]) / len(
            subjects_by_graph[a] | subjects_by_graph[b]
        )
        if (a, b) in estimates or jaccard >= 0.08:
            assert jaccard >= 0.02 and estimates[a, b] == pytest.approx(
                jaccard, abs=0.03
            )


def test_distinct_terms(spark, data_dir):
    pairs_by_predicate = defaultdict(list)
    for row in read_table_rows(data_dir, "quads"):
        pairs_by_predicate[row["predicate"]].append((row["subject"], row["object"]))
    estimates = jobs.approx_distinct_terms(spark, data_dir).collect()
    assert len(estimates) == len(pairs_by_predicate)
    for predicate, statement_count, *approx_counts in estimates:
        exact_counts = [
            len(set(column)) for column in zip(*pairs_by_predicate[predicate])
        ]
        assert statement_count == len(pairs_by_predicate[predicate])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_empty_literal_counts_as_distinct_term(spark):
    assert (
        sketches.estimate_distinct_terms(store(spark, [quad("s", "p", '"')]))
        .first()
        .objects
        == 1
    )


def test_frequent_terms(spark, data_dir):
    counts = Counter(
        row[column]
        for row in read_table_rows(data_dir, "quads")
        for column in ("subject", "object")
        if row[f"{column}_kind"] == "iri"
    )
    heavy_hitters = {
        term: count for term, count in counts.items() if count * 1000 >= counts.total()
    }
    assert dict(jobs.approx_frequent_terms(spark, data_dir).collect()) == heavy_hitters


def test_finds_heavy_hitter_interleaved_with_rare_terms(spark):
    rows = [quad("hub" if n % 20 == 0 else f"s{n}", "p", "_:hub") for n in range(4_000)]
    assert sketches.find_frequent_terms(store(spark, rows), 0.05).collect() == [
        (EX + "hub", 200)
    ]
    assert sketches.find_frequent_terms(store(spark, [])).count() == 0


def test_quantiles_ignore_non_numeric_and_non_finite_values(spark):
    literals = [f"{n}.0e0" for n in range(1, 1_001)] + [
        "NaN",
        "INF",
        "1e999",
        " 5",
        "",
        "1d",
    ]
    rows = [quad("s", "p", f'"{text}', datatype="xsd:integer") for text in literals]
    (row,) = sketches.estimate_literal_quantiles(
        store(spark, [*rows, quad("s", "q", '"1')])
    ).collect()
    assert row[:4] == (EX + "p", 1_000, 1, 1_000)
    assert row[4:] == pytest.approx((500, 900, 990), abs=11)


def test_graph_overlap_approximates_jaccard_similarity(spark, data_dir):
    subjects_by_graph = defaultdict(set)
    for row in read_table_rows(data_dir, "quads"):
        if (
            row["graph"] is not None
            and row["graph_kind"] == row["subject_kind"] == "iri"
        ):
            subjects_by_graph[row["graph"]].add(row["subject"])
    assert_overlaps(jobs.approx_graph_overlap(spark, data_dir), subjects_by_graph)


def test_overlap_of_graphs_exceeding_sketch_size_with_shared_hub(spark):
    id_ranges = {
        "a": (0, 60_000),
        "b": (30_000, 90_000),
        "c": (0, 5_000),
        "d": (89_000, 120_000),
    }
    id_ranges |= {
        f"small{n}": (200_000 + 100 * n, 200_100 + 100 * n) for n in range(30)
    }
    graphs_df = spark.createDataFrame(
        list(id_ranges.items()), "graph string, span array<int>"
    )
    statements_df = graphs_df.selectExpr(
        "graph",
        "explode(array_append(sequence(span[0], span[1] - 1), -1)) AS subject",
        "'iri' AS graph_kind",
        "'iri' AS subject_kind",
    )
    subjects_by_graph = {
        graph: {-1, *range(*bounds)} for graph, bounds in id_ranges.items()
    }
    assert_overlaps(sketches.estimate_graph_overlap(statements_df), subjects_by_graph)


def test_small_graphs_sharing_only_a_hub_are_not_overlap_candidates(spark):
    hashes_df = spark.range(1_500 * 12).selectExpr(
        "id div 12 AS graph",
        "CASE WHEN id % 12 = 0 THEN 0 WHEN id = 13 THEN 1 ELSE id END AS hash",
    )
    assert sketches.find_overlap_candidates(hashes_df, 0.08).collect() == [(0, 1)]
