"""A balanced kd-tree for batched queries over low-dimensional points."""

import numpy as np


class KdTree:
    """A complete binary tree with ``2 ** depth`` leaves. Each node splits at the median of its highest-variance axis.

    The root is node 1, and the children of node ``n`` are ``2n`` and ``2n + 1``. Row ``i`` of ``members`` lists the
    point indices of leaf ``i``, padded with -1. There must be at least as many points as leaves.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, self.n_leaves = depth, 1 << depth
        self._axes, self._splits = np.zeros(self.n_leaves, np.int64), np.zeros(
            self.n_leaves
        )
        indices_by_node = {1: np.arange(len(points))}
        for node in range(1, self.n_leaves):
            indices = indices_by_node.pop(node)
            axis = self._axes[node] = points[indices].var(axis=0).argmax()
            lower, upper = np.array_split(
                indices[np.argsort(points[indices, axis], kind="stable")], 2
            )
            self._splits[node] = points[upper[0], axis]
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = lower, upper

        leaves = list(indices_by_node.values())
        self.members = np.full((self.n_leaves, len(leaves[0])), -1)
        for row, leaf in zip(self.members, leaves):
            row[: len(leaf)] = leaf
        boxes = np.array(
            [(points[leaf].min(axis=0), points[leaf].max(axis=0)) for leaf in leaves]
        )
        self.enclose(np.arange(self.n_leaves), boxes[:, 0], boxes[:, 1])

    def enclose(self, leaves: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> None:
        """Set the bounding boxes of ``leaves`` and their ancestors. All other leaves are treated as empty."""
        self._lows = np.full((2 * self.n_leaves, lows.shape[1]), np.inf)
        self._highs = -self._lows
        self._lows[self.n_leaves + leaves], self._highs[self.n_leaves + leaves] = (
            lows,
            highs,
        )
        for level in reversed(range(self.depth)):
            nodes = np.arange(1 << level, 2 << level)
            self._lows[nodes] = np.minimum(
                self._lows[2 * nodes], self._lows[2 * nodes + 1]
            )
            self._highs[nodes] = np.maximum(
                self._highs[2 * nodes], self._highs[2 * nodes + 1]
            )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] >= self._splits[nodes]
            )
        return nodes - self.n_leaves

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the leaves whose bounding boxes are within each point's search radius.

        Return point indices, leaf indices and squared distances, sorted by point and then ascending distance.
        """
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for level in range(self.depth + 1):
            if level:
                point_idx = np.repeat(point_idx, 2)
                nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            axis_distances = np.maximum(
                self._lows[nodes] - points[point_idx],
                points[point_idx] - self._highs[nodes],
            )
            squared_distances = np.square(axis_distances.clip(min=0)).sum(axis=1)
            in_radius = squared_distances <= squared_radii[point_idx]
            point_idx = point_idx[in_radius]
            nodes = nodes[in_radius]
            squared_distances = squared_distances[in_radius]
        order = np.lexsort((squared_distances, point_idx))
        return point_idx[order], nodes[order] - self.n_leaves, squared_distances[order]
