import string
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, struct

from tests.llm.corpora import create_corpus_df, edge_case_rows, random_text, split_words
from tests.support import physical_plan, read_table_rows
from tripleframe.llm import jobs
from tripleframe.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tripleframe.llm.rule_ensemble import fit_rule_ensemble
from tripleframe.llm.text_statistics import STATISTIC_NAMES, text_statistics

LABEL_SCHEMA = "doc_id long, quality int"
ROWS = [
    (i, random_text(i, 50) if i % 3 else "BUY!!! $$$ " * (5 + i), "a")
    for i in range(150)
]


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i % 3 > 0)) for i in range(150)] + [
        (None, 1),
        (1, None),
        (777, 0),
        (1, 1),
    ]
    documents_df = create_corpus_df(spark, ROWS + edge_case_rows())
    return fit_quality_model(documents_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_sparse_ensemble_learns_noisy_conjunction_and_scores_without_udf(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((4000, 4)), columns=list("abcd"))
    true_labels = ((features.a > 0.5) & (features.b <= 0.6)).to_numpy()
    noisy_labels = (true_labels ^ (rng.random(4000) < 0.05)).astype(float)
    ensemble = fit_rule_ensemble(
        {n: features[n].to_numpy()[:3000] for n in features}, noisy_labels[:3000], 0.01
    )
    scored_df = spark.createDataFrame(features[3000:]).select(
        ensemble.probability(struct("*"))
    )
    assert np.mean((np.ravel(scored_df.collect()) > 0.5) == true_labels[3000:]) > 0.98
    assert len(ensemble.weights) < 20
    assert "Python" not in physical_plan(scored_df)


def reference_statistics(text: str | None) -> list[float]:
    if not (tokens := split_words(text)):
        return [0.0] * len(STATISTIC_NAMES)
    byte_lengths = [len(token.encode()) for token in tokens]
    punctuation = set(".,;:?'\"()-")
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        punctuation,
        set(string.punctuation) - punctuation,
    )
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    lines = [line for line in text.split("\n") if split_words(line)]
    return [
        len(tokens),
        sum(byte_lengths) / len(tokens),
        sum(length <= 3 for length in byte_lengths) / len(tokens),
        *(
            sum(char in char_class for char in text) / sum(byte_lengths)
            for char_class in char_classes
        ),
        len(set(tokens)) / len(tokens),
        max(Counter(tokens).values()) / len(tokens),
        (len(trigrams) - len(set(trigrams))) / max(len(trigrams), 1),
        1 - len(set(lines)) / len(lines),
        len(tokens) / len(lines),
    ]


def test_statistics_and_scores_match_reference(spark, data_dir):
    input_dfs = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    fitted_model = fit_quality_model(*input_dfs)
    rows = [
        (0, row["text"], None) for row in read_table_rows(data_dir, "documents")
    ] + edge_case_rows()
    scored_df = score_quality(create_corpus_df(spark, rows), fitted_model)
    for text, score, actual_stats in scored_df.select(
        "text", "score", text_statistics("text")
    ).collect():
        expected_stats = dict(zip(STATISTIC_NAMES, reference_statistics(text)))
        log_odds = fitted_model.intercept + sum(
            weight
            * all(
                (expected_stats[name] > threshold) == is_above
                for name, is_above, threshold in rule
            )
            for rule, weight in fitted_model.weights.items()
        )
        assert actual_stats.asDict() == pytest.approx(expected_stats)
        assert score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_statistics_match_known_values(spark):
    df = spark.range(1).select(
        text_statistics(lit("Go 12 go$.\nGo 12 go$.")).alias("s")
    )
    assert df.first().s.asDict() == pytest.approx(
        {
            "n_words": 6,
            "mean_word_bytes": 16 / 6,
            "short_word_share": 4 / 6,
            "upper_share": 2 / 16,
            "digit_share": 4 / 16,
            "punctuation_share": 2 / 16,
            "symbol_share": 2 / 16,
            "distinct_word_share": 3 / 6,
            "top_word_share": 2 / 6,
            "repeated_phrase_share": 1 / 4,
            "duplicate_line_share": 1 / 2,
            "words_per_line": 3,
        }
    )


def test_model_is_independent_of_held_out_labels_and_row_order(spark, model):
    flipped_labels = [(i, int((i % 3 > 0) != held_out(i))) for i in range(150)]
    documents_df = create_corpus_df(spark, ROWS[::-1] + ROWS[:9])
    assert (
        fit_quality_model(
            documents_df, spark.createDataFrame(flipped_labels, LABEL_SCHEMA)
        )
        == model
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    documents_df = create_corpus_df(spark, ROWS + edge_case_rows())
    scored_rows = score_quality(documents_df, model).collect()
    assert len(scored_rows) == len(ROWS + edge_case_rows())
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored_rows
    )
    assert len({(r.text or "", r.score) for r in scored_rows}) == len(
        {r.text or "" for r in scored_rows}
    )
    filtered_df = drop_low_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert {r.doc_id for r in filtered_df.collect()} & set(range(150)) == {
        i for i in range(150) if i % 3
    }


def test_empty_training_set_gives_neutral_scores(spark):
    empty_model = fit_quality_model(
        create_corpus_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert {
        row.score
        for row in score_quality(create_corpus_df(spark, ROWS), empty_model).collect()
    } == {0.5}
    assert not score_quality(create_corpus_df(spark, []), empty_model).collect()


def test_job_is_accurate_on_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    scored_rows = jobs.quality_scores(spark, data_dir).collect()
    assert all(row.held_out == held_out(row.doc_id) for row in scored_rows)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9
