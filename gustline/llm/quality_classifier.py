"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Each path in a set of shallow boosted trees becomes a rule: a conjunction of thresholds on text statistics.
L1-regularised (lasso) logistic regression selects a few of the rules, which are compiled into one Spark expression.
"""

import operator
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when, xxhash64

from gustline.llm.text_statistics import statistics

MAX_ROWS_PER_TREE = 4096
MIN_SAMPLES_LEAF = 2
SHRINKAGE = 0.3

FeatureValues = Mapping[str, np.ndarray]


class SplitCondition(NamedTuple):
    statistic: str
    above: bool
    cut: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[SplitCondition, ...]


def _evaluate_rule(
    rule: Rule, features: FeatureValues | Mapping[str, Column]
) -> np.ndarray | Column:
    """Evaluate a rule as a boolean mask, on NumPy arrays for training or Spark columns for inference."""
    return reduce(
        operator.and_,
        (
            features[name] > threshold if above else features[name] <= threshold
            for name, above, threshold in rule
        ),
    )


class RuleEnsemble(NamedTuple):
    intercept: float
    weights: Mapping[Rule, float]

    def score(self, counts: Column) -> Column:
        """Return the probability of label 1 for a ``text_counts`` struct. Empty texts are scored on zero counts."""
        features = statistics(counts)
        terms = [lit(self.intercept)]
        terms += [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def describe(self) -> list[str]:
        """Return the rules as readable strings, sorted by descending absolute weight."""
        return [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted(
                self.weights.items(), key=lambda item: -abs(item[1])
            )
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _find_best_split(
    features: FeatureValues, residuals: np.ndarray, indices: np.ndarray
) -> tuple[str, float] | None:
    """Find the split of the given rows that most reduces residual variance, using midpoints as thresholds."""
    best_split, best_gain = None, 1e-6
    n_left = np.arange(1, len(indices))
    n_right = len(indices) - n_left
    for name, column in features.items():
        order = indices[np.argsort(column[indices], kind="stable")]
        sorted_values = column[order]
        left_sums = np.cumsum(residuals[order] - residuals[indices].mean())[:-1]
        is_valid_split = (sorted_values[:-1] < sorted_values[1:]) & (
            np.minimum(n_left, n_right) >= MIN_SAMPLES_LEAF
        )
        gains = np.where(is_valid_split, left_sums**2 * (1 / n_left + 1 / n_right), 0)
        if gains.max(initial=0) > best_gain:
            split_index = gains.argmax()
            best_split = (
                name,
                float(sorted_values[split_index] + sorted_values[split_index + 1]) / 2,
            )
            best_gain = gains[split_index]
    return best_split


def _iter_leaf_rules(
    features: FeatureValues,
    residuals: np.ndarray,
    indices: np.ndarray,
    max_depth: int,
    path: Rule = (),
) -> Iterator[Rule]:
    split = (
        _find_best_split(features, residuals, indices)
        if len(path) < max_depth
        else None
    )
    if split:
        name, threshold = split
        for above in (False, True):
            child_indices = indices[(features[name][indices] > threshold) == above]
            yield from _iter_leaf_rules(
                features,
                residuals,
                child_indices,
                max_depth,
                (*path, SplitCondition(name, above, threshold)),
            )
    elif path:
        yield path


def _extract_tree_rules(
    features: FeatureValues,
    labels: np.ndarray,
    prior_logit: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> list[Rule]:
    """Fit boosted trees and return each node's path as a rule, keeping the shortest of rules that match the same rows."""
    rng = np.random.default_rng(seed)
    logits = np.full(len(labels), prior_logit)
    paths = set()
    for _ in range(n_trees):
        probs = _sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_indices = rng.permutation(len(labels))[:MAX_ROWS_PER_TREE]
        sampled_features = {
            name: features[name]
            for name in rng.permutation(list(features))[
                : len(features) // 2 + 1
            ].tolist()
        }
        for leaf in _iter_leaf_rules(
            sampled_features, residuals, sampled_indices, max_depth
        ):
            leaf_mask = _evaluate_rule(leaf, features)
            logits[leaf_mask] += (
                SHRINKAGE * residuals[leaf_mask].sum() / (hessians[leaf_mask].sum() + 1)
            )
            paths.update(leaf[:length] for length in range(1, len(leaf) + 1))
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(paths, key=lambda rule: (len(rule), rule)):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    return list(rules_by_mask.values())


def lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights for a binary ``design_matrix``, minimising mean log loss plus ``penalty`` times their L1 norm.

    Column 0 is the intercept and is not penalised. Each Newton step is solved by coordinate descent.
    """
    packed_rows, inverse_indices = np.unique(
        np.packbits(design_matrix, axis=1), axis=0, return_inverse=True
    )
    unique_rows = np.unpackbits(
        packed_rows, axis=1, count=design_matrix.shape[1]
    ).astype(np.float32)
    row_freqs = np.bincount(inverse_indices) / len(labels)
    positive_freqs = np.bincount(inverse_indices, labels) / len(labels)
    weights = np.zeros(design_matrix.shape[1])
    penalties = np.r_[0, np.full(design_matrix.shape[1] - 1, penalty)]
    for _ in range(40):
        prev_weights = weights.copy()
        probs = _sigmoid(unique_rows @ weights.astype(np.float32))
        gradient = (
            (row_freqs * probs - positive_freqs).astype(np.float32) @ unique_rows
        ).astype(float)
        hessian = (
            unique_rows.T
            * (row_freqs * np.maximum(probs * (1 - probs), 1e-3)).astype(np.float32)
        ) @ unique_rows
        for _ in range(20):
            for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
                rho = hessian[j, j] * weights[j] - gradient[j]
                step = (
                    np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
                    - weights[j]
                )
                weights[j] += step
                gradient += step * hessian[j]
        if np.abs(weights - prev_weights).max() < 1e-3:
            break
    return weights


def fit_rule_ensemble(
    examples: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble on a hash-based sample of at most ``max_examples`` rows (``doc_id``, ``counts``, ``label``).

    ``doc_id`` is used only for sampling. Rows whose label is not 0 or 1 are ignored, and rows are not deduplicated.
    With only one class, every text scores the smoothed class prior; with no examples, every text scores 0.5.
    """
    feature_cols = statistics(col("counts"))
    sample = (
        examples.where(col("label").isin(0, 1))
        .orderBy(xxhash64(lit(seed), "doc_id", "counts"), "label")
        .limit(max_examples)
        .select(
            col("label").cast("double"),
            *(column.alias(name) for name, column in feature_cols.items()),
        )
        .toArrow()
    )
    labels = sample["label"].to_numpy()
    features = {name: sample[name].to_numpy() for name in feature_cols}
    prior_logit = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = (
        _extract_tree_rules(features, labels, prior_logit, n_trees, max_depth, seed)
        if 0 < labels.sum() < len(labels)
        else []
    )
    if not rules:
        return RuleEnsemble(prior_logit, {})
    design_matrix = np.column_stack(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = lasso_logistic(design_matrix, labels, penalty).tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights) if abs(weight) > 1e-9},
    )
