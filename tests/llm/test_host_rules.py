import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import create_corpus_df, edge_case_rows, random_text, split_words
from tests.support import row_multiset, physical_plan, read_table_rows
from tripleframe.llm import jobs
from tripleframe.llm.host_rules import (
    extract_host,
    fit_beta_prior,
    evaluate_host_rules,
    compute_text_counts,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(doc_id, text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    counts = (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *counts, base_failed


def test_counts_match_brute_force(spark):
    text_at_repeat_threshold = f"a b c d e {random_text(1, 40)} a b c d e"
    texts = [
        text_at_repeat_threshold,
        "a " * 5,
        "a " * 6,
        "a b " * 50_000,
        "x\n\nx\nx\r\n \n \n<#>||\n",
    ]
    texts += [random_text(seed, 80, vocabulary=3) for seed in range(20)]
    rows = [(i, text, "a") for i, text in enumerate(texts)] + edge_case_rows()
    result_df = evaluate_host_rules(create_corpus_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert row_multiset(result_df) == row_multiset(
        brute_force(*row[:2]) for row in rows
    )


def test_filters_on_each_rule_and_smoothed_host_failure_rate(spark):
    def fails_rules(text):
        _, n_words, _, n_symbols, n_dup_lines, _, base_failed = brute_force(None, text)
        n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
        return base_failed or 2 * n_symbols > n_words or 2 * n_dup_lines > n_lines

    boundary_texts = [random_text(1, 20) + "#" * n for n in (10, 11)] + [
        random_text(1, 20) + "\nx" * n for n in (3, 4)
    ]
    assert list(map(fails_rules, boundary_texts)) == [False, True, False, True]
    texts_by_host = {
        "mixed": boundary_texts + [boundary_texts[0]] * 9,
        "poor": boundary_texts + [boundary_texts[1]] * 30,
    }
    texts_by_host["good"] = [boundary_texts[0]] * 20
    host_stats = {
        host: (len(texts), sum(map(fails_rules, texts)))
        for host, texts in texts_by_host.items()
    }
    prior = fit_beta_prior(
        spark.createDataFrame(host_stats.values(), "documents long, failures long")
    )
    rates = {
        h: (n_failed + prior.failures) / (n_docs + sum(prior))
        for h, (n_docs, n_failed) in host_stats.items()
    }
    rows = [
        (i, text, host)
        for host, texts in texts_by_host.items()
        for i, text in enumerate(texts)
    ]
    expected = [
        (i, host, not fails_rules(text) and rates[host] <= 0.5)
        for i, text, host in rows
    ]
    assert rates["poor"] > 0.5
    assert row_multiset(
        evaluate_host_rules(create_corpus_df(spark, rows)).select(
            "doc_id", "host", "kept"
        )
    ) == row_multiset(expected)


def test_rejects_only_hosts_with_sufficient_evidence(spark):
    host_stats = {"spam": (60, 54), "unlucky": (3, 2), None: (30, 29)}
    host_stats |= {f"fine{n}": (60, 3 + n % 5) for n in range(40)}
    pages = [
        (host, i < n_failed)
        for host, (n_docs, n_failed) in host_stats.items()
        for i in range(n_docs)
    ]
    rows = [
        (i, "junk" if failed else random_text(i, 20), host)
        for i, (host, failed) in enumerate(pages)
    ]
    results = evaluate_host_rules(create_corpus_df(spark, rows)).collect()
    assert {row.host for row in results if row.host_rejected} == {"spam"}
    assert all(
        row.kept == (not row.base_failed and row.host != "spam") for row in results
    )


def test_fitted_prior_recovers_beta_parameters(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 80) for _ in range(4000)]
    host_stats = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes
    ]
    prior = fit_beta_prior(
        spark.createDataFrame(host_stats, "documents long, failures long")
    )
    assert prior == pytest.approx((2, 8), rel=0.15)


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.org./a?b",
        "http://u@blog.example.org:80/",
        "not a url",
        None,
    ]
    df = spark.createDataFrame([(url,) for url in urls], "url string")
    domains = [row[0] for row in df.select(extract_host(col("url"))).collect()]
    assert domains == ["example.org", "blog.example.org", None, None]


def test_text_counts_use_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        compute_text_counts(create_corpus_df(spark, edge_case_rows()), "source")
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 1


def test_empty_input_returns_no_rows(spark):
    assert not evaluate_host_rules(create_corpus_df(spark, [])).collect()


def test_job_matches_brute_force(spark, data_dir):
    expected = (
        brute_force(r["doc_id"], r["text"])
        for r in read_table_rows(data_dir, "documents")
    )
    assert row_multiset(
        jobs.host_quality_rules(spark, data_dir).select("doc_id", *COUNT_COLUMNS)
    ) == row_multiset(expected)
