"""Both span deduplication methods must remove exactly the words covered by repeated windows."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import count, expr, lit

from tests.llm.corpora import create_corpus_df, edge_case_rows, random_text, split_words
from tests.support import row_multiset, settings, read_table_rows
from tripleframe.llm import de_bruijn, jobs
from tripleframe.llm.de_bruijn import remove_repeated_windows, repeated_paths
from tripleframe.llm.frames import select_keyed_texts
from tripleframe.llm.minimisers import shared_walks
from tripleframe.llm.sparse_suffixes import remove_repeated_passages

parametrize_methods = pytest.mark.parametrize(
    "remove", [remove_repeated_passages, remove_repeated_windows]
)


def brute_force(rows, window):
    doc_tokens = [split_words(row[1]) for row in rows]
    doc_ngrams = [
        [" ".join(t[i : i + window]) for i in range(len(t) - window + 1)]
        for t in doc_tokens
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for row, tokens, ngrams in zip(rows, doc_tokens, doc_ngrams):
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        kept_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        yield row[0], len(tokens), len(removed_positions), kept_text


def assert_matches_brute_force(result_df, rows, window):
    actual = result_df.collect()
    assert all(
        sum(span.end - span.start for span in r.spans) == r.n_removed for r in actual
    )
    assert row_multiset((*r[:3], r.kept_text) for r in actual) == row_multiset(
        brute_force(rows, window)
    )


@parametrize_methods
def test_handles_edge_case_rows_window_boundaries_and_frequent_passage(spark, remove):
    rng = random.Random(0)
    passage = split_words(random_text(0, 120))
    texts = [
        f"{random_text(10 + i, 5)} {random_text(i // 2, 34 + i // 2)} x{i}"
        for i in range(6)
    ]
    texts += [
        "loop " * 35,
        "again " * 36,
        "a b c " * 3000,
        f"{random_text(7, 40)} and {random_text(7, 40)}",
    ]
    for i in range(300):
        excerpt = passage[rng.randrange(60) : rng.randrange(60, 120)]
        texts.append(
            " ".join(
                [random_text(100 + i, i % 9), *excerpt, random_text(500 + i, i % 7)]
            )
        )
    rows = [(i, text, None) for i, text in enumerate(texts)] + edge_case_rows()
    assert_matches_brute_force(remove(create_corpus_df(spark, rows), 35), rows, 35)


@parametrize_methods
def test_handles_dense_branching_from_small_vocabulary(spark, remove):
    rows = [(i, random_text(i, i % 70, vocabulary=2), None) for i in range(200)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_matches_brute_force(remove(create_corpus_df(spark, rows), 16), rows, 16)


@parametrize_methods
def test_empty_input_returns_no_rows(spark, remove):
    assert not remove(create_corpus_df(spark, [])).collect()


def test_hash_collisions_do_not_remove_distinct_paths(spark, monkeypatch):
    seeds = []

    def collide_on_first_seed(texts, window, seed):
        seeds.append(seed)
        patched_df = (
            texts if seed else texts.withColumn("text", lit(random_text(0, 12)))
        )
        return shared_walks(patched_df, window, seed)

    monkeypatch.setattr(de_bruijn, "shared_walks", collide_on_first_seed)
    rows = [(i, random_text(i // 2, 12), None) for i in range(3)]
    rows.append((3, f"{random_text(0, 6)} {random_text(9, 6)}", None))
    assert_matches_brute_force(
        remove_repeated_windows(create_corpus_df(spark, rows), 6), rows, 6
    )
    assert seeds == [0, 1]


def test_identical_texts_compact_to_one_path_and_partial_overlap_splits_it(spark):
    def get_path_stats(*texts):
        documents_df = create_corpus_df(
            spark, [(i, text, None) for i, text in enumerate(texts)]
        )
        by_path = repeated_paths(select_keyed_texts(documents_df), 35).groupBy(
            "source", "target"
        )
        return row_multiset(
            by_path.agg(expr("max(end - start)"), count("*")).drop("source", "target")
        )

    text = random_text(0, 2000)
    assert get_path_stats(text, text) == row_multiset([(2000, 2)])
    assert get_path_stats(text, text, random_text(0, 500)) == row_multiset(
        [(500, 3), (1534, 2)]
    )


@pytest.mark.parametrize(
    ("job", "window"), [(jobs.repeated_passages, 50), (jobs.repeated_windows, 35)]
)
def test_job_matches_brute_force(spark, data_dir, job, window):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = (
        (*id_and_counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for *id_and_counts, kept_text in brute_force(rows, window)
    )
    assert row_multiset(job(spark, data_dir).drop("spans")) == row_multiset(expected)
