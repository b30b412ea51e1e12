"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A row's log-odds are a sum over lookup tables: one per feature, indexed by the feature's bin, and one per selected
feature pair. The tables are learned by cyclic boosting, which adds one shallow tree to each table in turn.
"""

import itertools
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``smoothing`` is added to each leaf's Hessian sum to regularize small leaves."""

    bins: int = 32
    cycles: int = 60
    n_pairs: int = 6
    pair_cycles: int = 20
    learning_rate: float = 0.05
    smoothing: float = 1.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges near a feature's quantiles, each at the midpoint of two adjacent observed values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    lower_idx = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _sides(histogram: np.ndarray, axis: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right sums for every candidate split along an axis."""
    left_sums, total = np.split(histogram.cumsum(axis), [-1], axis)
    return left_sums, total - left_sums


def _split_gains(histogram: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the gain of each candidate split along the last axis.

    Throughout this module, ``histogram`` stacks the per-bin sums of residuals and Hessians.
    """
    return sum(
        residual**2 / (hessian + smoothing)
        for residual, hessian in _sides(histogram, -1)
    )


def _fit_feature_tree(
    histogram: np.ndarray, smoothing: float, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    if depth == 0 or histogram.shape[1] == 1:
        return np.full(
            histogram.shape[1], histogram[0].sum() / (histogram[1].sum() + smoothing)
        )
    children = np.split(
        histogram, [_split_gains(histogram, smoothing).argmax() + 1], axis=1
    )
    return np.concatenate(
        [_fit_feature_tree(child, smoothing, depth - 1) for child in children]
    )


def _fit_interaction_tree(histogram: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the Newton steps of the best tree that splits on the first feature, then on the second in each child.

    The splits are chosen jointly because the first split of a pure interaction has no gain on its own.
    """
    if min(histogram.shape) == 1:
        return np.zeros(histogram.shape[1:])
    gains = sum(
        _split_gains(side, smoothing).max(axis=1) for side in _sides(histogram, 1)
    )
    children = np.split(histogram, [gains.argmax() + 1], axis=1)
    steps = [
        _fit_feature_tree(child.sum(axis=1), smoothing, depth=1) for child in children
    ]
    return np.repeat(steps, [child.shape[1] for child in children], axis=0)


class _Trainer:
    """Boosting state: the current lookup tables and the log-odds they predict for the training rows."""

    def __init__(
        self,
        binned: np.ndarray,
        n_bins: list[int],
        labels: np.ndarray,
        intercept: float,
        params: BoostingParams,
    ):
        self.binned = binned
        self.n_bins = n_bins
        self.labels = labels
        self.settings = params
        self.log_odds = np.full(len(labels), intercept)
        self.tables: dict[tuple[int, ...], np.ndarray] = {}

    def next_tree(self, term: tuple[int, ...]) -> tuple[np.ndarray, float]:
        """Fit the residuals on the features in ``term`` and return the best tree and its gain."""
        shape = [self.n_bins[feature] for feature in term]
        flat_bins = np.ravel_multi_index(self.binned[list(term)], shape)
        probs = _sigmoid(self.log_odds)
        histogram = [
            np.bincount(flat_bins, weights, np.prod(shape))
            for weights in (self.labels - probs, probs * (1 - probs))
        ]
        histogram, smoothing = (
            np.reshape(histogram, (2, *shape)),
            self.settings.smoothing,
        )
        if len(term) == 1:
            trees = [_fit_feature_tree(histogram, smoothing)]
        else:
            trees = [
                _fit_interaction_tree(histogram, smoothing),
                _fit_interaction_tree(histogram.swapaxes(1, 2), smoothing).T,
            ]
        return max(
            ((tree, (tree * histogram[0]).sum()) for tree in trees),
            key=lambda candidate: candidate[1],
        )

    def boost(self, terms: list[tuple[int, ...]], cycles: int) -> None:
        """Run ``cycles`` boosting rounds, each adding one tree, scaled by the learning rate, to every term's table."""
        for term in terms * cycles:
            step = self.settings.learning_rate * self.next_tree(term)[0]
            self.tables[term] = self.tables.get(term, 0) + step
            self.log_odds += step[tuple(self.binned[list(term)])]


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier. ``tables`` maps a feature index or index pair to its per-bin log-odds contributions."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> "AdditiveModel":
        """Fit to 0/1 labels: main effects first, then the pairwise interactions that best explain the residuals."""
        edges = [_bin_edges(values, params.bins) for values in samples.T]
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        trainer = _Trainer(
            _bin_features(samples, edges),
            [len(feature_edges) + 1 for feature_edges in edges],
            labels,
            intercept,
            params,
        )
        trainer.boost([(feature,) for feature in range(len(edges))], params.cycles)
        pairs = sorted(
            itertools.combinations(range(len(edges)), 2),
            key=lambda pair: -trainer.next_tree(pair)[1],
        )
        trainer.boost(pairs[: params.n_pairs], params.pair_cycles)
        return cls(intercept, edges, trainer.tables)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        binned = _bin_features(samples, self.edges)
        return _sigmoid(
            self.intercept
            + sum(
                table[tuple(binned[list(term)])] for term, table in self.tables.items()
            )
        )


def _bin_features(samples: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )
