"""A sparse rule ensemble (Friedman and Popescu, 2008), fitted to a sample and evaluated in Spark.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Logistic regression with a lasso penalty then selects a small subset of them.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

_NUM_TREES = 40
_MAX_DEPTH = 3
_MIN_LEAF_SIZE = 2
_LEARNING_RATE = 0.8
_NEWTON_STEPS = 12
_COORDINATE_DESCENT_SWEEPS = 25
_MIN_CURVATURE = 0.01

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: Features | Column) -> np.ndarray | Column:
    """Return whether all conditions of ``rule`` hold, given NumPy arrays or a struct column."""
    predicates = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a column expression over a struct of features."""
        terms = (
            holds(rule, features).cast("int") * w for rule, w in self.weights.items()
        )
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: Features, labels: np.ndarray, penalty: float, seed: int = 0
) -> RuleEnsemble:
    """Fit to 0/1 labels. If either class is missing, predict the smoothed positive rate."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules_by_mask: dict[bytes, Rule] = {}
    if 0 < labels.sum() < len(labels):
        for rule in sorted(
            _generate_candidate_rules(
                features, labels, prior, np.random.default_rng(seed)
            ),
            key=len,
        ):
            mask = holds(rule, features)
            rules_by_mask.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    if not rules_by_mask:
        return RuleEnsemble(prior, {})
    rules = list(rules_by_mask.values())
    rule_matrix = np.column_stack([holds(rule, features) for rule in rules])
    intercept, weights = _fit_lasso_logistic(rule_matrix, labels, prior, penalty)
    return RuleEnsemble(intercept, {r: float(w) for r, w in zip(rules, weights) if w})


def _generate_candidate_rules(
    features: Features, labels: np.ndarray, prior: float, rng: np.random.Generator
) -> Iterator[Rule]:
    """Fit boosted trees, each on half the rows and features, and yield each node's path as a rule."""
    log_odds = np.full(len(labels), prior)
    names = list(features)
    for _ in range(_NUM_TREES):
        residuals = labels - _sigmoid(log_odds)
        sampled_names = rng.permutation(names)[: (len(names) + 1) // 2].tolist()
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < 0.5))]
        while nodes:
            path, rows = nodes.pop()
            columns = {
                name: features[name][rows]
                for name in sampled_names
                if len(path) < _MAX_DEPTH
            }
            if split := _best_split(columns, residuals[rows]):
                name, threshold = split
                for above in (False, True):
                    rule = (*path, Condition(name, above, threshold))
                    nodes.append((rule, rows[(columns[name] > threshold) == above]))
                    yield rule
            elif path:
                log_odds[holds(path, features)] += (
                    _LEARNING_RATE * residuals[rows].mean()
                )


def _best_split(columns: Features, residuals: np.ndarray) -> tuple[str, float] | None:
    """Return the feature and threshold that reduce squared error most, or None if no split does."""
    n_rows = len(residuals)
    best = None
    best_gain = 1e-9
    if n_rows < 2 * _MIN_LEAF_SIZE:
        return None
    n_left = np.arange(_MIN_LEAF_SIZE, n_rows - _MIN_LEAF_SIZE + 1)
    for name, values in columns.items():
        order = np.argsort(values, kind="stable")
        below = values[order[n_left - 1]]
        above = values[order[n_left]]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[n_left - 1]
        gains = (below < above) * left_sums**2 * n_rows / (n_left * (n_rows - n_left))
        if gains[split_idx := gains.argmax()] > best_gain:
            best = (name, float(below[split_idx] + above[split_idx]) / 2)
            best_gain = gains[split_idx]
    return best


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, intercept: float, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit by Newton steps solved with coordinate descent (Friedman, Hastie and Tibshirani, 2010)."""
    design = np.column_stack([np.ones(len(labels)), rule_matrix])
    weights = np.append(intercept, np.zeros(rule_matrix.shape[1]))
    penalties = [0.0] + [penalty] * rule_matrix.shape[1]
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(design @ weights)
        curvature = np.maximum(predicted * (1 - predicted), _MIN_CURVATURE)
        scaled = design * np.sqrt(curvature / len(labels))[:, None]
        hessian = scaled.T @ scaled
        neg_gradient = (labels - predicted) @ design / len(labels)
        for _ in range(_COORDINATE_DESCENT_SWEEPS):
            for j, (row, l1_penalty) in enumerate(zip(hessian, penalties)):
                rho = neg_gradient[j] + row[j] * weights[j]
                new_weight = (rho - min(max(rho, -l1_penalty), l1_penalty)) / row[j]
                if new_weight != weights[j]:
                    neg_gradient -= (new_weight - weights[j]) * row
                    weights[j] = new_weight
    return float(weights[0]), weights[1:]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns pairwise so the expression tree stays shallow even with many rules."""
    while len(terms) > 1:
        terms = [
            reduce(add, terms[start : start + 2]) for start in range(0, len(terms), 2)
        ]
    return terms[0]
