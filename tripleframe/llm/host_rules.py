"""Rule-based quality filtering of documents and the hosts that publish them.

If most of a host's pages fail the rules, all of its pages are rejected. Small hosts have few
samples, so each failure rate is first shrunk towards a beta prior fitted across all hosts. Only
built-in Spark expressions are used. The texts are scanned once and never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from tripleframe.llm.frames import WORD_PATTERN, text_or_empty, split_words
from tripleframe.operators.joins import splittable_join
from tripleframe.storage import materialize, materialize_with_cleanup

SYMBOL_PATTERN = "[#*$%&|<>]+"
REPEAT_WINDOW = 5

_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document rules and for a host's smoothed failure rate.

    ``prior_strengths`` bounds the fitted prior's effective sample size, in documents, regardless of
    how similar the hosts are.
    """

    min_words: int = 10
    repeated_words_percent: int = 20
    symbols_per_100_words: int = 50
    duplicate_lines_percent: int = 50
    host_failure_rate: float = 0.5
    prior_strengths: tuple[float, float] = (2.0, 1000.0)


class BetaPrior(NamedTuple):
    failures: float
    passes: float


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host without the ``www.`` prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.|\.$", "")


def evaluate_host_rules(
    documents: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``host``, text counts and rule results.

    - ``base_failed``: the text is too short or too repetitive. Null and empty texts also fail.
    - ``rules_failed``: ``base_failed``, or the text has too many symbols or duplicate lines.
    - ``host_failure_rate``: the smoothed fraction of the host's documents that fail.
    - ``host_rejected``: that rate exceeds its threshold.
    - ``kept``: the document passes every rule and its host is not rejected.

    A value equal to its threshold passes. Documents without a host are evaluated on the document
    rules alone. Duplicate rows are counted separately, a null ``doc_id`` is preserved, and other
    columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    return materialize_with_cleanup(_apply_rules, documents, host, limits)


def _apply_rules(
    documents: DataFrame, host: Column | str, limits: QualityThresholds
) -> DataFrame:
    base_failed = (col("n_words") < limits.min_words) | _exceeds_percent(
        "n_repeat_words", limits.repeated_words_percent, "n_words"
    )
    rules_failed = (
        base_failed
        | _exceeds_percent("n_symbols", limits.symbols_per_100_words, "n_words")
        | _exceeds_percent("n_dup_lines", limits.duplicate_lines_percent, "n_lines")
    )
    flagged_df = materialize(compute_text_counts(documents, host)).withColumns(
        {"base_failed": base_failed, "rules_failed": rules_failed}
    )
    host_stats = materialize(
        flagged_df.dropna(subset="host")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), count_if("rules_failed").alias("failures")
        )
    )
    prior = fit_beta_prior(host_stats, limits.prior_strengths)
    smoothed_rate = (col("failures") + prior.failures) / (col("documents") + sum(prior))
    host_rates = host_stats.select("host", smoothed_rate.alias("host_failure_rate"))
    host_rejected = coalesce(
        col("host_failure_rate") > limits.host_failure_rate, lit(False)
    )
    return splittable_join(flagged_df, host_rates, ["host"], "left").select(
        *flagged_df.columns,
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        (~col("rules_failed") & ~host_rejected).alias("kept"),
    )


def fit_beta_prior(
    host_stats: DataFrame,
    strength_bounds: tuple[float, float] = QualityThresholds.prior_strengths,
) -> BetaPrior:
    """Fit a beta prior to per-host ``documents`` and ``failures`` using the method of moments.

    The variance explained by sampling alone is subtracted first (Kleinman, 1973). More similar
    hosts give a stronger prior, with the strength clamped to ``strength_bounds``.
    """
    (
        num_hosts,
        num_documents,
        num_failures,
        sum_squared_sizes,
        weighted_squared_rates,
    ) = host_stats.selectExpr(
        "count(*)",
        "sum(documents)",
        "sum(failures)",
        "sum(pow(documents, 2))",
        "sum(CAST(pow(failures, 2) / documents AS decimal(28, 9)))",
    ).first()
    if not num_hosts:
        return BetaPrior(1.0, 1.0)
    mean = num_failures / num_documents
    variance = mean * (1 - mean)
    overdispersion = (
        float(weighted_squared_rates) - num_failures * mean - variance * (num_hosts - 1)
    )
    max_overdispersion = variance * (
        num_documents - sum_squared_sizes / num_documents - (num_hosts - 1)
    )
    min_strength, max_strength = strength_bounds
    strength = (
        max_overdispersion / overdispersion - 1
        if min(overdispersion, max_overdispersion) > 0
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def compute_text_counts(documents: DataFrame, host: Column | str) -> DataFrame:
    """Compute the per-document counts used by the quality rules.

    ``word_chars`` counts code points. ``n_lines`` counts lines that contain a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by any five-word window that occurs more than once in the text.
    """
    text = text_or_empty()
    host = col(host) if isinstance(host, str) else host
    without_symbols = regexp_replace(text, SYMBOL_PATTERN, "")
    tokenized_df = documents.select(
        "doc_id",
        host.cast("string").alias("host"),
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        (octet_length(text) - octet_length(without_symbols)).alias("symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return tokenized_df.select(
        "doc_id", "host", *(c.cast("long").alias(n) for n, c in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are sorted by hash to find candidates, which are then sorted by text to confirm matches.
    """

    def window_at(start: Column) -> Column:
        return F.slice(words, start.cast("int"), REPEAT_WINDOW)

    def pack_hash_and_start(start: Column) -> Column:
        return xxhash64(window_at(start)).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def to_window_struct(entry: Column) -> Column:
        start = entry.bitwiseAND(_POSITION_MASK)
        return struct(
            concat_ws(" ", window_at(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        window_size = lit(REPEAT_WINDOW)
        return aggregate(
            gaps, lit(0).cast("long"), lambda acc, gap: acc + least(gap, window_size)
        )

    all_starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    candidates = _filter_duplicate_entries(
        transform(all_starts, pack_hash_and_start),
        lambda e: e.bitwiseAND(~_POSITION_MASK),
    )
    duplicates = _filter_duplicate_entries(
        transform(candidates, to_window_struct), lambda entry: entry["words"]
    )
    count = _bind_once(sort_array(duplicates["start"]), count_covered_words)
    return when(size(words) > REPEAT_WINDOW, count).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return _bind_once(sort_array(entries), filter_adjacent_duplicates)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a variable so that lambdas in ``func`` do not recompute it per element."""
    return transform(array(value), func)[0]


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * col(count_col) > percent * col(total_col)
