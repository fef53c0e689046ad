"""Isolation forest anomaly detection: random splits isolate outliers in few steps.

See Liu, Ting and Zhou, "Isolation forest", 2008. Here split thresholds are drawn from a node's full
bounding box, not just the range of its samples. This lets a tree isolate unseen values, and a tiny
deviation in a near-constant feature does not score as high as a large one.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf


def _expected_depth(num_points: int) -> float:
    """Return the mean number of splits needed to isolate one of ``num_points`` points."""
    return 2 * (1 / np.arange(2, num_points + 1)).sum()


@dataclass(frozen=True)
class IsolationForest:
    """A forest of complete binary trees, one per array row; node n has children 2n and 2n + 1.

    Unsplit nodes have an infinite threshold, which routes their points to the left child.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    tree_rows: int

    @classmethod
    def grow(
        cls, points: np.ndarray, num_trees: int, sample_size: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on its own sample of ``sample_size`` points. Features must be in [0, 1]."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        max_depth = math.ceil(math.log2(max(sample_size, 2)))
        bounds = np.tile([0.0, 1.0], (points.shape[1], 1))
        features = np.zeros((num_trees, 1 << max_depth), np.int16)
        thresholds = np.full(features.shape, np.inf)
        path_lengths = np.zeros(features.shape)

        def split_node(
            tree: int, node: int, samples: np.ndarray, node_bounds: np.ndarray
        ) -> None:
            depth = node.bit_length() - 1
            if depth == max_depth or not len(samples):
                leaf = (node << (max_depth - depth)) - (1 << max_depth)
                path_lengths[tree, leaf] = depth + _expected_depth(len(samples) + 1)
                return
            feature = features[tree, node] = rng.integers(len(node_bounds))
            threshold = thresholds[tree, node] = rng.uniform(*node_bounds[feature])
            left = node_bounds.copy()
            right = node_bounds.copy()
            left[feature, 1] = right[feature, 0] = threshold
            split_node(tree, 2 * node, samples[samples[:, feature] <= threshold], left)
            split_node(
                tree, 2 * node + 1, samples[samples[:, feature] > threshold], right
            )

        for tree in range(num_trees):
            split_node(
                tree,
                1,
                points[rng.choice(len(points), sample_size, replace=False)],
                bounds,
            )
        return cls(features, thresholds, path_lengths, sample_size)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in (0, 1]. Shorter mean path lengths give higher scores."""
        num_leaves = self.features.shape[1]
        rows = np.arange(len(points))
        total = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total += path_lengths[nodes - num_leaves]
        return 2 ** -(
            total / len(self.features) / _expected_depth(max(self.tree_rows, 2))
        )

    def score(self, features: list[Column]) -> Column:
        """Return an anomaly score column by applying ``scores`` in an Arrow UDF."""

        def score_batch(points: pa.Array) -> pa.Array:
            return pa.array(
                self.scores(points.flatten().to_numpy().reshape(len(points), -1))
            )

        return arrow_udf(score_batch, "double")(array(*features))
