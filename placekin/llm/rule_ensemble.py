"""Sparse rule ensembles (Friedman and Popescu, 2008), fitted on a sample and applied as SQL.

Boosted shallow trees generate candidate rules: the path to each node is a conjunction of threshold
tests. A logistic regression with a lasso penalty then weights the rules and discards most of them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLDS_PER_FEATURE = 63
LEARNING_RATE = 0.15
# Fraction of features sampled per tree, so that the trees produce diverse rules.
FEATURE_FRACTION = 0.5
MIN_LEAF_ROWS = 2
MIN_GAIN = 1.0
NEWTON_STEPS, SWEEPS = 12, 25
# Log-odds magnitude at which a probability is treated as 0 or 1.
MAX_LOG_ODDS = 40.0


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier: the log-odds of label 1 are the intercept plus matching rule weights."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features_col: str) -> Column:
        """Return the probability of label 1 as one expression over a struct column of features."""
        terms = [f"{self.intercept!r}D"]
        for rule, weight in self.weights.items():
            predicate = " and ".join(
                f"{features_col}.{condition}D" for condition in rule
            )
            terms.append(f"if({predicate}, {weight!r}D, 0D)")
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def __str__(self) -> str:
        by_weight = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_weight
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 3,
    penalty: float = 0.01,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. The lasso penalty on the summed loss is `penalty * sqrt(rows)`.

    If no example has label 0, every probability is 1; if all examples do, it is nearly 0.
    """
    if labels.all() or not labels.any():
        return RuleEnsemble(MAX_LOG_ODDS if labels.all() else -MAX_LOG_ODDS, {})
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(_tree_paths(features, labels, num_trees, depth), key=len):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    design = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = lasso_logistic(
        design, labels, penalty * len(labels) ** 0.5
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit one weight per row of the design matrix. The first row is the unpenalised intercept.

    Each Newton step solves its penalised quadratic by coordinate descent, then a backtracking line
    search halves the step until the loss decreases.
    """
    design = design.astype(np.float32)
    penalties = np.where(np.arange(len(design)) > 0, penalty, 0.0)

    def loss(weights: np.ndarray) -> float:
        logits = (weights.astype(np.float32) @ design).astype(np.float64)
        return np.sum(np.logaddexp(0, logits) - labels * logits) + penalties @ np.abs(
            weights
        )

    weights = np.zeros(len(design))
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(weights.astype(np.float32) @ design)
        gradient = (design @ (probs - labels).astype(np.float32)).astype(np.float64)
        hessian = ((design * (probs * (1 - probs) + 1e-5)) @ design.T).astype(
            np.float64
        )
        target = _coordinate_descent(weights.copy(), gradient, hessian, penalties)
        current_loss = loss(weights)
        candidates = (
            weights + (target - weights) / 2**halvings for halvings in range(10)
        )
        weights = next(
            (candidate for candidate in candidates if loss(candidate) < current_loss),
            weights,
        )
    return weights


def _coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(SWEEPS):
        for i, row in enumerate(hessian):
            rho = weights[i] * row[i] - gradient[i]
            weight = (max(rho - penalties[i], 0) + min(rho + penalties[i], 0)) / row[i]
            if weight != weights[i]:
                gradient += (weight - weights[i]) * row
                weights[i] = weight
    return weights


def _tree_paths(
    features: dict[str, np.ndarray], labels: np.ndarray, num_trees: int, depth: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees on the logistic loss and yield the path to each non-root node."""
    rng = np.random.default_rng(0)
    quantiles = np.linspace(0, 1, THRESHOLDS_PER_FEATURE + 2)[1:-1]
    bins = {
        name: np.searchsorted(np.quantile(x, quantiles), x)
        for name, x in features.items()
    }
    logits = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(num_trees):
        probs = _sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_features = rng.permutation(list(features))[
            : round(FEATURE_FRACTION * len(features)) or 1
        ]
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            split = len(path) < depth and _best_split(
                bins, sampled_features.tolist(), rows, residuals, hessians
            )
            if not split:
                logits[rows] += (
                    LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            name, above = split
            values = features[name][rows]
            threshold = float(values[~above].max() + values[above].min()) / 2
            for side in (False, True):
                rule = (*path, Condition(name, side, threshold))
                nodes.append((rule, rows[above == side]))
                yield rule


def _best_split(
    bins: dict[str, np.ndarray],
    feature_names: Sequence[str],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[str, np.ndarray] | None:
    """Return the highest-gain split as (feature, mask of rows above the threshold), if any."""
    best, best_gain = None, MIN_GAIN
    histogram_weights = (None, residuals[rows], hessians[rows])
    for name in feature_names:
        binned = bins[name][rows]
        count, residual, hessian = (
            np.bincount(binned, weights).cumsum() for weights in histogram_weights
        )
        gain = residual**2 / (hessian + 1) + (residual[-1] - residual) ** 2 / (
            hessian[-1] - hessian + 1
        )
        gain = (gain - gain[-1]) * (
            np.minimum(count, len(rows) - count) >= MIN_LEAF_ROWS
        )
        if gain.max() > best_gain:
            best = (name, binned > gain.argmax())
            best_gain = gain.max()
    return best


def _evaluate_rule(rule: Rule, features: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce(
        [(features[name] > threshold) == above for name, above, threshold in rule]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -MAX_LOG_ODDS, MAX_LOG_ODDS)))
