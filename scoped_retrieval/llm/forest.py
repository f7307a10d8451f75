"""Random projection trees over vectors that fit in a single task (Dasgupta and Freund, 2008)."""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

_LEAVES_PER_RERANK = 64


@dataclass(frozen=True)
class RandomProjectionForest:
    """Complete binary trees that split their rows in half along a random direction at every node.

    Nodes are numbered from 1, with the children of ``n`` at ``2n`` and ``2n + 1``. ``thresholds``
    are indexed by tree and node, and ``directions`` by tree and level, since all nodes of a level
    share one (Hyvönen et al., 2016). ``orders`` holds each tree's row indices in leaf order.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    orders: np.ndarray

    @classmethod
    def grow(
        cls,
        vectors: np.ndarray,
        num_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> RandomProjectionForest:
        """Build the forest, splitting at the median rank so duplicates keep the leaves balanced."""
        num_rows, dimension = vectors.shape
        depth = (math.ceil(num_rows / leaf_size) - 1).bit_length()
        directions = rng.standard_normal((num_trees, depth, dimension))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        thresholds = np.zeros((num_trees, 1 << depth))
        orders = np.tile(
            np.arange(num_rows, dtype=np.min_scalar_type(num_rows)), (num_trees, 1)
        )
        for tree, order in enumerate(orders):
            level_projections = directions[tree] @ vectors.T
            for node in range(1, 1 << depth):
                node_rows = _node_row_slice(node, num_rows)
                left_rows = _node_row_slice(2 * node, num_rows)
                split_index = left_rows.stop - node_rows.start
                projections = level_projections[node.bit_length() - 1, order[node_rows]]
                partitioned = np.argpartition(projections, split_index)
                thresholds[tree, node] = projections[partitioned[split_index]]
                order[node_rows] = order[node_rows][partitioned]
        return cls(directions, thresholds, orders)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf in the first tree."""
        nodes = np.ones(len(vectors), np.int32)
        for direction in self.directions[0]:
            nodes = 2 * nodes + (
                (vectors * direction).sum(axis=1) >= self.thresholds[0, nodes]
            )
        return nodes

    def leaves_near(
        self, query: np.ndarray, radius: float, margin_factor: float
    ) -> np.ndarray:
        """Return the first tree's leaves that likely hold rows within ``radius`` of the query."""
        nodes = np.ones(1, np.int32)
        limit = _margin_limit(query, radius, margin_factor)
        for projection in self.directions[0] @ query:
            margins = projection - self.thresholds[0, nodes]
            nodes = np.concatenate(
                [2 * nodes[margins <= limit], 2 * nodes[margins >= -limit] + 1]
            )
        return nodes

    def nearest(
        self,
        vectors: np.ndarray,
        query: np.ndarray,
        k: int,
        margin_factor: float,
        visited: np.ndarray,
        radius: float = math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` nearest rows found within ``radius`` and their exact distances.

        All trees share one priority queue of branches, keyed by the largest split margin between
        the query and the branch. Leaves are visited and their rows reranked until the smallest
        queued margin exceeds the margin limit for the ``k``-th distance. Rows set in the
        ``visited`` mask are skipped, and the mask is updated in place with the rows examined.
        """
        projections = (self.directions @ query).tolist()
        get_threshold = self.thresholds.item
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        neighbours = np.empty(0, np.int64)
        distances = np.empty(0)

        while queue and queue[0][0] <= (
            limit := _margin_limit(query, radius, margin_factor)
        ):
            leaf_rows = []
            while (
                queue and queue[0][0] <= limit and len(leaf_rows) < _LEAVES_PER_RERANK
            ):
                max_margin, tree, node = heapq.heappop(queue)
                for projection in projections[tree][node.bit_length() - 1 :]:
                    margin = projection - get_threshold(tree, node)
                    node = 2 * node + (margin >= 0)
                    if -limit <= margin <= limit:
                        heapq.heappush(
                            queue, (max(max_margin, abs(margin)), tree, node ^ 1)
                        )
                leaf_rows.append(self.orders[tree, _node_row_slice(node, len(vectors))])

            previously_visited = visited.copy()
            visited[np.concatenate(leaf_rows)] = True
            candidates = np.flatnonzero(visited != previously_visited)
            diffs = vectors.take(candidates, axis=0).astype(float, copy=False)
            diffs -= query
            neighbours = np.concatenate([neighbours, candidates])
            distances = np.append(
                distances, np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            )
            in_radius = np.flatnonzero(distances <= radius)
            top_k = in_radius[
                np.lexsort((neighbours[in_radius], distances[in_radius]))[:k]
            ]
            neighbours = neighbours[top_k]
            distances = distances[top_k]
            if len(neighbours) == k:
                radius = distances[-1]
        return neighbours, distances


def _margin_limit(query: np.ndarray, radius: float, margin_factor: float) -> float:
    """Return the largest split margin to cross when searching for rows within ``radius``.

    A random projection shrinks a distance by about the square root of the dimension, and
    ``margin_factor`` is a multiple of that typical projected distance. A projection never exceeds
    the original distance, so the search is exact once ``margin_factor`` reaches that square root.
    """
    tolerance = 1e-6 * (radius + np.abs(query).max())
    return margin_factor * radius / math.sqrt(len(query)) + tolerance


def _node_row_slice(node: int, num_rows: int) -> slice:
    depth = node.bit_length() - 1
    index_in_level = node - (1 << depth)
    return slice(
        index_in_level * num_rows >> depth, (index_in_level + 1) * num_rows >> depth
    )
