"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008).

Every path from the root of a shallow boosted tree is a rule: a conjunction of feature thresholds.
L1-regularized (lasso) logistic regression fits the rule weights and keeps only a few rules. The model
is interpretable and is evaluated as a single generated column expression.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

_BINS = 128
_SHRINKAGE = 0.3
_MIN_LEAF_ROWS = 2
_SUBSAMPLE_FRACTION = 0.6
_MIN_NOISE = 0.05
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 25, 50, 1e-4


class Condition(NamedTuple):
    """A threshold predicate on one feature: `statistic > bound` if `above`, otherwise `statistic <= bound`."""

    statistic: str
    above: bool
    bound: float

    def sql(self, struct_col: str) -> str:
        """Render the condition as a SQL predicate on a field of `struct_col`."""
        return f"`{struct_col}`.`{self.statistic}` {'>' if self.above else '<='} {self.bound!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, struct_col: str) -> Column:
        """Return the predicted probability as an expression over the features in `struct_col`."""
        terms = [
            f"IF({' AND '.join(condition.sql(struct_col) for condition in rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-expr(_balanced_sum([f"{self.intercept!r}D", *terms]))))

    def to_json(self) -> str:
        """Serialize the model to JSON for storage or review."""
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        """Deserialize a model written by `to_json`."""
        data = json.loads(text)
        return cls(
            data["intercept"],
            {
                tuple(map(Condition._make, rule)): weight
                for rule, weight in data["rules"]
            },
        )


def fit_rules(
    features: np.ndarray,
    labels: np.ndarray,
    names: Sequence[str],
    trees: int = 40,
    depth: int = 3,
    penalty: float = 1.0,
) -> RuleEnsemble:
    """Fit a model to a feature matrix and 0/1 labels. With a single class or no rows, the model is constant.

    The L1 strength is `penalty` times the label noise, divided by the square root of the row count.
    The noise is estimated from an initial, weakly regularized fit (following Sun and Zhang, 2012).
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    # Deduplicate rules that select the same rows or their complement, keeping the shortest.
    candidates: dict[bytes, tuple[Rule, np.ndarray]] = {}
    if 0 < labels.sum() < len(labels):
        paths = _tree_paths(features, labels, names, prior, trees, depth)
        for rule, mask in sorted(paths, key=lambda path: len(path[0])):
            candidates.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (rule, mask))
    if not candidates:
        return RuleEnsemble(prior, {})
    rules, masks = zip(*candidates.values())
    design = np.array([np.ones(len(labels)), *masks], np.float32)
    base_strength = penalty / np.sqrt(len(labels))
    initial_weights = _logistic_lasso(design, labels, prior, base_strength * _MIN_NOISE)
    noise = max(
        np.std(labels - _sigmoid(initial_weights.astype(design.dtype) @ design)),
        _MIN_NOISE,
    )
    intercept, *weights = _logistic_lasso(
        design, labels, prior, base_strength * noise
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _balanced_sum(terms: Sequence[str]) -> str:
    half = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:half])} + {_balanced_sum(terms[half:])})"
        if half
        else terms[0]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values, at evenly spaced quantiles and the widest gaps."""
    distinct = np.unique(column)
    quantiles = distinct.searchsorted(
        np.quantile(column, np.linspace(0, 1, _BINS * 3 // 4), method="lower")
    )
    widest_gaps = np.diff(distinct).argsort(kind="stable")[1 - _BINS // 4 :]
    split_indices = np.union1d(quantiles[quantiles < len(distinct) - 1], widest_gaps)
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _tree_paths(
    features: np.ndarray,
    labels: np.ndarray,
    names: Sequence[str],
    prior: float,
    trees: int,
    depth: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Fit gradient-boosted trees with row and feature subsampling, yielding each node's path and row mask."""
    rng = np.random.default_rng(0)
    edges = [_bin_edges(column) for column in features.T]
    bins = np.array(
        [edge.searchsorted(column) for edge, column in zip(edges, features.T)]
    )
    log_odds = np.full(len(labels), prior)
    for _ in range(trees):
        predicted = _sigmoid(log_odds)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        in_sample = rng.random(len(labels)) < _SUBSAMPLE_FRACTION
        feature_ids = rng.permutation(len(names))[
            : max(round(len(names) * _SUBSAMPLE_FRACTION), 1)
        ]
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, mask = nodes.pop()
            rows = np.flatnonzero(mask & in_sample)
            split = len(path) < depth and _best_split(
                bins[np.ix_(feature_ids, rows)], residuals[rows], hessians[rows]
            )
            if not split:
                log_odds[mask] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            feature_id = feature_ids[split[0]]
            split_bin = split[1]
            for above in (False, True):
                condition = Condition(
                    names[feature_id], above, float(edges[feature_id][split_bin])
                )
                nodes.append(
                    (
                        (*path, condition),
                        mask & ((bins[feature_id] > split_bin) == above),
                    )
                )
                yield nodes[-1]


def _best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    """Return the feature index and last left bin of the highest-gain split, or None if no split reduces the loss."""
    left_count, left_resid, left_hess = (
        np.array([np.bincount(column, weights, _BINS).cumsum() for column in bins])
        for weights in (None, residuals, hessians)
    )
    parent_gain = residuals.sum() ** 2 / (hessians.sum() + 1)
    gains = left_resid**2 / (left_hess + 1) + (residuals.sum() - left_resid) ** 2 / (
        hessians.sum() - left_hess + 1
    )
    gains[np.minimum(left_count, len(residuals) - left_count) < _MIN_LEAF_ROWS] = 0
    return (
        divmod(int(gains.argmax()), _BINS) if gains.max() > parent_gain + 1e-9 else None
    )


def _logistic_lasso(
    design: np.ndarray, labels: np.ndarray, prior: float, strength: float
) -> np.ndarray:
    """Fit L1-regularized logistic weights, one per row of `design`. The first is the unpenalized intercept.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010),
    followed by a backtracking line search on the penalized loss.
    """

    def loss(candidate: np.ndarray) -> float:
        log_odds = candidate.astype(design.dtype) @ design
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(candidate)

    penalties = np.full(len(design), strength)
    weights = np.zeros(len(design))
    penalties[0], weights[0] = 0, prior
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(weights.astype(design.dtype) @ design)
        gradient = design @ (predicted - labels).astype(design.dtype) / len(labels)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = design[active] * np.sqrt(
            np.maximum(predicted * (1 - predicted), 1e-4) / len(labels)
        )
        step = np.zeros(len(design))
        step[active] = _newton_step(
            weights[active], gradient[active], scaled @ scaled.T, penalties[active]
        )
        while loss(weights + step) > loss(weights) and np.abs(step).max() >= _TOLERANCE:
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            break
        weights += step
    return weights


def _newton_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    new_weights = weights.copy()
    gradient = gradient.astype(float)
    for _ in range(_SWEEPS):
        prev_weights = new_weights.copy()
        for i, (row, penalty) in enumerate(zip(hessian, penalties)):
            rho = new_weights[i] * row[i] - gradient[i]
            delta = (rho - min(max(rho, -penalty), penalty)) / row[i] - new_weights[i]
            if delta:
                gradient += delta * row
                new_weights[i] += delta
        if np.abs(new_weights - prev_weights).max() < _TOLERANCE:
            break
    return new_weights - weights
