"""Split off a held-out set before training and evaluate models on it."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, sha2

logger = logging.getLogger(__name__)


class Score(NamedTuple):
    hits: int
    trials: int

    @property
    def rate(self) -> float | None:
        return self.hits / self.trials if self.trials else None


class EvaluationResult(NamedTuple):
    """A model's output and its score on the held-out examples."""

    rows: DataFrame
    score: Score


def is_held_out(key: Column, sixteenths: int) -> Column:
    """Flag about ``sixteenths`` / 16 of all keys, based on the first hex digit of their SHA-256."""
    return sha2(key, 256) < f"{sixteenths:x}"


def measure_hit_rate(metric_name: str, test_df: DataFrame, is_hit: Column) -> Score:
    """Count the hits and total rows in ``test_df``, then log and return the score."""
    score = Score(*test_df.agg(count_if(is_hit), count("*")).first())
    logger.info("%s: %d of %d held-out examples", metric_name, score.hits, score.trials)
    return score
