"""An isolation forest (Liu, Ting and Zhou, 2008): samples that take few random splits to isolate are anomalous."""

import math
from dataclasses import dataclass

import numpy as np


def _expected_depth(n_samples: int) -> float:
    """Return the average path length in a fully grown random tree over ``n_samples`` samples."""
    return 2 * sum(1 / k for k in range(2, n_samples + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees in complete binary heap layout, one per array row. Below a leaf, traversal always goes left."""

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, samples: np.ndarray, n_trees: int, tree_rows: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on ``tree_rows`` random rows of ``samples``, or on all rows if there are fewer."""
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(samples))
        max_depth = math.ceil(math.log2(max(tree_rows, 1)))
        features = np.zeros((n_trees, 1 << max_depth), np.int64)
        thresholds = np.full(features.shape, np.inf)
        path_lengths = np.zeros(features.shape)

        def build_subtree(tree: int, node: int, depth: int, rows: np.ndarray) -> None:
            splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
            if depth == max_depth or not len(splittable_features):
                path_lengths[tree, (node << (max_depth - depth)) - (1 << max_depth)] = (
                    depth + _expected_depth(len(rows))
                )
                return
            features[tree, node] = feature = splittable_features[
                rng.integers(len(splittable_features))
            ]
            thresholds[tree, node] = threshold = rng.uniform(
                rows[:, feature].min(), rows[:, feature].max()
            )
            build_subtree(
                tree, 2 * node, depth + 1, rows[rows[:, feature] <= threshold]
            )
            build_subtree(
                tree, 2 * node + 1, depth + 1, rows[rows[:, feature] > threshold]
            )

        for tree in range(n_trees):
            build_subtree(
                tree, 1, 0, samples[rng.choice(len(samples), tree_rows, replace=False)]
            )
        return cls(features, thresholds, path_lengths, _expected_depth(tree_rows))

    def anomaly_scores(self, samples: np.ndarray) -> np.ndarray:
        """Return a score in [0, 1] per sample: 0.5 at the expected path length, and higher for shorter paths."""
        if not self.usual_length:
            return np.full(len(samples), 0.5)
        n_leaves = self.cuts.shape[1]
        row_idx = np.arange(len(samples))
        total_path_length = np.zeros(len(samples))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[row_idx, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - n_leaves]
        return 2 ** (-total_path_length / len(self.cuts) / self.usual_length)
