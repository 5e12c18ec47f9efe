"""A forest of random-projection trees over unit vectors.

Each tree level projects onto one random direction, and each node splits at the median of its sample (Hyvönen
et al., 2016). This keeps the forest small and lets a batch of vectors be routed with one matrix product. Nodes use
one-based binary heap indexing; leaf ids are zero-based and unique across the forest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """`directions` is indexed by (tree, level, component) and `splits` by (tree, node). All vectors have unit norm."""

    directions: np.ndarray
    splits: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, leaf_rows: int, seed: int) -> Forest:
        """Fit trees deep enough that each leaf holds between `leaf_rows` and `2 * leaf_rows` sample rows."""
        depth = max((len(sample) // leaf_rows).bit_length() - 1, 0)
        directions = np.random.default_rng(seed).standard_normal(
            (trees, depth, sample.shape[1])
        )
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        splits = np.zeros((trees, 2**depth))
        for tree in range(trees):
            nodes = np.ones(len(sample), np.int64)
            for projections in directions[tree] @ sample.T:
                order = np.lexsort((projections, nodes))
                node_ids, starts, counts = np.unique(
                    nodes[order], return_index=True, return_counts=True
                )
                median_bounds = (
                    projections[order[starts + (counts - 1) // 2]],
                    projections[order[starts + counts // 2]],
                )
                splits[tree, node_ids] = np.mean(median_bounds, axis=0)
                nodes = 2 * nodes + (projections > splits[tree, nodes])
        return cls(directions, splits)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        tree_ids = np.arange(len(self.splits))
        nodes = np.ones((len(vectors), len(tree_ids)), np.int32)
        for level in range(self.directions.shape[1]):
            nodes = 2 * nodes + (
                vectors @ self.directions[:, level].T > self.splits[tree_ids, nodes]
            )
        return (nodes + (tree_ids - 1) * self.splits.shape[1]).astype(np.int32)

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield every leaf id in the forest in best-first order for `query`.

        A single priority queue holds the unexplored branches of all trees, ordered by the sum of squared margins
        crossed to reach them. Trees with splits close to the query are therefore probed more often.
        """
        projections = (self.directions @ query).tolist()
        leaves_per_tree = self.splits.shape[1]
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - self.splits.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree

    def leaves_for_recall(
        self,
        trials: Iterable[tuple[np.ndarray, Iterable[Iterable[int]]]],
        recall: float,
    ) -> int:
        """Return the probe count needed for `recall`. Each trial pairs a query with its true neighbours' leaf ids."""
        probe_counts = []
        for query, neighbour_leaves in trials:
            remaining = [set(leaves) for leaves in neighbour_leaves]
            target_leaves = set().union(*remaining)
            for num_probes, leaf in enumerate(self.nearest_leaves(query), start=1):
                if not remaining:
                    break
                if leaf in target_leaves:
                    probe_counts += [
                        num_probes for leaves in remaining if leaf in leaves
                    ]
                    remaining = [leaves for leaves in remaining if leaf not in leaves]
        return max(
            int(np.quantile(probe_counts or [0], recall, method="higher")),
            len(self.splits),
        )
