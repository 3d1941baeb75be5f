import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_corpus_df,
    lower_ascii,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import row_multiset, read_table_rows
from tripleframe.llm import jobs
from tripleframe.llm.frames import select_keyed_texts
from tripleframe.llm.jaccard_join import find_near_duplicates
from tripleframe.llm.shingles import shingle_profiles
from tripleframe.llm.signature_trees import TreeEntry, TreeJoin

THRESHOLD = Fraction(3, 4)


def shingles(text, width=5):
    tokens = split_words(lower_ascii(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def label_components(sets):
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= THRESHOLD * (len(left) + len(right) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force(rows, width=5):
    sets = [shingles(row[1], width) for row in rows]
    labels = label_components(sets)
    for row, doc_shingles, label in zip(rows, sets, labels):
        ids = [
            other_row[0]
            for other_row, other_label in zip(rows, labels)
            if other_label == label
        ]
        yield row[0], len(doc_shingles), min(
            (i for i in ids if i is not None), default=None
        ), len(ids)


def members(sets):
    return [
        TreeEntry(i, len(s), np.array(list(s), np.int64).tobytes())
        for i, s in enumerate(sets)
    ]


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40))
def test_tree_join_matches_brute_force_connected_components(sets):
    join = TreeJoin(THRESHOLD, members(sets)).within()
    assert [join.leader(i) for i in range(len(sets))] == label_components(sets)


def test_near_duplicate_cluster_needs_linear_comparisons(monkeypatch):
    calls, original_may_link = [], TreeJoin._may_link
    monkeypatch.setattr(
        TreeJoin, "_may_link", lambda *args: calls.append(1) or original_may_link(*args)
    )
    join = TreeJoin(
        THRESHOLD, members({*range(50), 100 + i} for i in range(128))
    ).within()
    assert len(join.links) == 127 and len(calls) < 8 * 128


@pytest.mark.parametrize("fan_out", [512, 3, 2])
def test_shared_shingle_counts_across_packs_are_independent_of_fan_out(spark, fan_out):
    rows = [(i, random_text(i, 30, vocabulary=9), None) for i in range(60)]
    doc_frequencies = Counter(
        shingle for _, text, _ in rows for shingle in shingles(text, 3)
    )
    texts_df = select_keyed_texts(create_corpus_df(spark, rows))
    for row in shingle_profiles(
        texts_df, 3, THRESHOLD, pack_bytes=2000, fan_out=fan_out
    ).collect():
        doc_shingles = shingles(rows[row.doc_id][1], 3)
        n_shared = sum(doc_frequencies[shingle] > 1 for shingle in doc_shingles)
        expected = n_shared if n_shared >= THRESHOLD * len(doc_shingles) else None
        assert (row.profile and len(row.profile.shared) // 8) == expected


def test_sets_near_threshold_match_brute_force_with_small_trees(spark):
    rng = random.Random(1)
    texts = (
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(3, 9))) for _ in range(400)
    )
    rows = [(i, text, None) for i, text in enumerate(texts)]
    result_df = find_near_duplicates(
        create_corpus_df(spark, rows), width=1, tree_sets=4
    )
    assert row_multiset(result_df) == row_multiset(brute_force(rows, width=1))


def test_handles_edge_cases_transitive_matches_large_clusters_and_boilerplate(spark):
    words = split_words(random_text(0, 400))
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{random_text(1, 60)} x{i % 300}" for i in range(400)]
    texts += [f"{random_text(2, 60)} {random_text(100 + i, 14)}" for i in range(100)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "One two",
        "one  TWO\n",
        "É",
        "é",
        "one two x",
    ]
    rows = [(i, text, None) for i, text in enumerate(texts)] + edge_case_rows()
    assert row_multiset(
        find_near_duplicates(create_corpus_df(spark, rows))
    ) == row_multiset(brute_force(rows))


def test_empty_input_returns_no_rows(spark):
    assert not find_near_duplicates(create_corpus_df(spark, [])).collect()


def test_job_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert row_multiset(jobs.near_duplicates(spark, data_dir)) == row_multiset(
        brute_force(rows)
    )
