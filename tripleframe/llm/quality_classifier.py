"""Score text quality with a small, interpretable rule ensemble.

The rules are fitted to a bounded sample of labelled documents and compiled into a column
expression, so scoring is a single pass without a shuffle. Scores depend only on the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

from tripleframe.llm.frames import select_keyed_texts, text_or_empty
from tripleframe.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tripleframe.llm.text_statistics import STATISTIC_NAMES, text_statistics

DEFAULT_THRESHOLD = 0.3


def is_held_out() -> Column:
    """Return the holdout predicate: about 20% of documents by id hash, plus all with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Train a classifier on the binary ``quality`` column of ``labels``, excluding the holdout set.

    At most ``max_examples`` labelled documents are sampled by id hash, and only their statistics
    are collected to the driver. A larger lasso ``penalty`` selects fewer rules. Null and unmatched
    labels are ignored, and duplicate rows count once. Without any labels, the model scores every
    text 0.5.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id", "quality"]
    sampled_labels = (
        labels.filter(~is_held_out() & col("quality").isin(0, 1))
        .select(col("doc_id").cast("long"), "quality")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    examples = (
        select_keyed_texts(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "_tag",
            "quality",
            text_statistics(col("text")).alias("statistics"),
        )
        .distinct()
        .orderBy(*sort_keys, "_tag")
        .limit(max_examples)
        .select("quality", "statistics.*")
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in STATISTIC_NAMES}
    return fit_rule_ensemble(
        features, examples["quality"].to_numpy().astype(float), penalty
    )


def score_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    Null text is treated as empty. Rows are scored independently, so duplicates get the same score.
    Existing ``score`` and ``predicted`` columns are replaced, and all other columns pass through.
    Texts are never truncated, and empty input returns no rows.
    """
    scored = _score_rows(documents.drop("score", "predicted"), model)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("row.*", "score", predicted)


def drop_low_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all their columns unchanged."""
    return (
        _score_rows(documents, model).filter(col("score") >= threshold).select("row.*")
    )


def _score_rows(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    statistics = text_statistics(text_or_empty()).alias("statistics")
    with_statistics = documents.select(struct("*").alias("row"), statistics)
    return with_statistics.select(
        "row", model.probability(col("statistics")).alias("score")
    )
