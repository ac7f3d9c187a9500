"""Isolation forest for anomaly detection: outliers take fewer random splits to isolate than inliers.

See Liu, Ting and Zhou, "Isolation Forest" (2008).
"""

import math

import numpy as np


def _average_path_length(num_points: int) -> float:
    """Return the mean path length in a random tree built on `num_points` points."""
    return 2 * sum(1 / rank for rank in range(2, num_points + 1))


class IsolationForest:
    """Isolation trees stored in heap layout: the root is node 1, and the children of node `n` are `2n` and `2n + 1`."""

    def __init__(self, points: np.ndarray, trees: int, points_per_tree: int, seed: int):
        """Fit each tree on an independent random subsample of the rows of `points`."""
        sample_size = min(points_per_tree, len(points))
        self._height = math.ceil(math.log2(max(sample_size, 2)))
        self._scale = _average_path_length(max(sample_size, 2))
        shape = (trees, 2 << self._height)
        self._feature = np.zeros(shape, np.int64)
        self._split = np.full(shape, np.inf)
        self._low = np.full(shape, -np.inf)
        self._high = np.full(shape, np.inf)
        self._steps = np.zeros(shape)
        rng = np.random.default_rng(seed)
        for tree in range(trees):
            self._grow(
                tree,
                1,
                points[rng.choice(len(points), sample_size, replace=False)],
                rng,
            )

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if node >> self._height or not len(splittable_features):
            self._steps[tree, node] = _average_path_length(len(points))
            return
        feature = rng.choice(splittable_features)
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self._feature[tree, node], self._split[tree, node], self._steps[tree, node] = (
            feature,
            threshold,
            1,
        )
        self._low[tree, node], self._high[tree, node] = values.min(), values.max()
        self._grow(tree, 2 * node, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], rng)

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each point, averaged over the trees.

        If a point outside a node's range had been in the training sample, the split could have fallen in the gap and
        isolated it immediately. The rest of its path is weighted by the probability that this would not have happened.
        """
        trees = np.arange(len(self._split))
        rows = np.arange(len(points))[:, None]
        node = np.ones((len(points), len(trees)), np.int64)
        lengths = np.zeros(node.shape)
        survival_prob = np.ones(node.shape)
        for _ in range(self._height):
            lengths += survival_prob * self._steps[trees, node]
            values = points[rows, self._feature[trees, node]]
            low = self._low[trees, node]
            high = self._high[trees, node]
            gap = np.abs(values - np.clip(values, low, high))
            survival_prob *= 1 - gap / (high - low + gap)
            node = 2 * node + (values > self._split[trees, node])
        return (lengths + survival_prob * self._steps[trees, node]).mean(axis=1)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, and close to 1 for outliers."""
        return 2 ** -(self.path_lengths(points) / self._scale)
