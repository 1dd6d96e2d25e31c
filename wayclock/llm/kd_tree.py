"""A balanced kd-tree for incremental nearest-neighbour search."""

from collections.abc import Callable, Iterator

import numpy as np

# Growth factor for the number of leaves visited in each search step.
_GROWTH = 8


class KdTree:
    """A kd-tree of up to ``depth`` levels, with each node split at the median of its widest axis.

    ``leaves`` holds the point indices of each leaf, and ``lows`` and ``highs`` hold the bounds of its region.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.points = points
        self.leaves = [np.arange(len(points))]
        self.lows = np.full((1, points.shape[1]), -np.inf)
        self.highs = np.full((1, points.shape[1]), np.inf)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        for _ in range(min(depth, len(points).bit_length() - 1)):
            self._split_leaves()

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        nodes = np.zeros(len(points), np.int64)
        for axes, medians in self.levels:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] >= medians[nodes]
            )
        return nodes

    def leaf_distances(self, query: np.ndarray) -> np.ndarray:
        """Return, for each leaf, a lower bound on the squared distance from the query to its points."""
        gaps = np.maximum(np.maximum(self.lows - query, query - self.highs), 0)
        return np.einsum("ij,ij->i", gaps, gaps)

    def nearest_first(
        self, query: np.ndarray, reach: Callable[[], float]
    ) -> Iterator[np.ndarray]:
        """Yield growing batches of point indices, nearest first, until the next squared distance exceeds ``reach()``.

        The search radius may shrink after any batch. Leaves are visited nearest first, and a point is yielded once
        no unvisited leaf can contain a closer one.
        """
        bounds = self.leaf_distances(query)
        queue, candidates, distances, n_leaves = (
            np.argsort(bounds),
            np.zeros(0, int),
            np.zeros(0),
            _GROWTH,
        )
        while len(queue):
            indices, queue = (
                np.concatenate(
                    [self.leaves[leaf] for leaf in queue[:n_leaves].tolist()]
                ),
                queue[n_leaves:],
            )
            diffs = self.points.take(indices, axis=0)
            diffs -= query
            candidates = np.append(candidates, indices)
            distances = np.append(distances, np.einsum("ij,ij->i", diffs, diffs))
            queue = queue[bounds[queue] <= reach()]
            is_ready = distances <= (bounds[queue[0]] if len(queue) else reach())
            ready, start = np.flatnonzero(is_ready), 0
            ready = ready[np.argsort(distances[ready])]
            while start < len(ready) and distances[ready[start]] <= reach():
                end = 2 * start + len(indices) // _GROWTH + 1
                yield candidates[ready[start:end]]
                start = end
            candidates, distances, n_leaves = (
                candidates[~is_ready],
                distances[~is_ready],
                _GROWTH * n_leaves,
            )

    def _split_leaves(self) -> None:
        axes = np.array(
            [np.ptp(self.points[leaf], axis=0).argmax() for leaf in self.leaves]
        )
        sorted_leaves = [
            leaf[np.argsort(self.points[leaf, axis], kind="stable")]
            for leaf, axis in zip(self.leaves, axes)
        ]
        medians = self.points[[leaf[len(leaf) // 2] for leaf in sorted_leaves], axes]
        self.levels.append((axes, medians))
        self.leaves = [
            child
            for leaf in sorted_leaves
            for child in np.split(leaf, [len(leaf) // 2])
        ]
        self.lows, self.highs = self.lows.repeat(2, axis=0), self.highs.repeat(
            2, axis=0
        )
        left_children = 2 * np.arange(len(axes))
        self.highs[left_children, axes] = self.lows[left_children + 1, axes] = medians
