"""A forest of random-projection trees over one shard of vectors.

Every level of a tree projects the vectors onto a random direction and splits each node at its median, so trees
are balanced regardless of the data. A search traverses all trees with one priority queue, which always yields
the leaf with the smallest sum of margins over the splits that separate it from the query.

Vectors are scaled into the unit ball and lifted onto its surface with an extra coordinate (Neyshabur and
Srebro, 2015). A larger inner product then means a smaller distance, which is what such trees preserve.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np

from shelfsmith.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges


def build_forest(
    ids: np.ndarray, vectors: np.ndarray, trees: int, leaf_rows: int, seed: int
) -> dict[str, np.ndarray]:
    """Build the arrays of a forest over vectors with distinct ids. Duplicate vectors are indexed once."""
    order = np.argsort(ids)
    vectors, inverse, id_counts = np.unique(
        vectors[order], axis=0, return_inverse=True, return_counts=True
    )
    count, dimension = vectors.shape
    depth = max(0, math.ceil(math.log2(count / leaf_rows)))

    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    lifted = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )
    directions = np.random.default_rng(seed).standard_normal(
        (trees, depth, dimension + 1)
    )
    splits = np.zeros((trees, 1 << depth))
    members = np.tile(np.arange(count, dtype=np.int32), (trees, 1))
    for tree in range(trees):
        for level, projections in enumerate(directions[tree] @ lifted.T):
            node = parent_indices(np.diff(_node_bounds(count, level)))
            members[tree] = members[
                tree, np.lexsort([projections[members[tree]], node])
            ]
            ordered = projections[members[tree]]
            midpoints = _node_bounds(count, level + 1)[1::2]
            splits[tree, 1 << level : 2 << level] = (
                ordered[midpoints - 1] + ordered[midpoints]
            ) / 2
    return {
        "shape": np.array([trees, depth, dimension]),
        "ids": ids[order][np.argsort(inverse, kind="stable")],
        "copies": id_counts,
        "vectors": vectors,
        # Drop the extra coordinate, which is always 0 for a query.
        "directions": directions[..., :dimension],
        "splits": splits,
        "members": members,
    }


class Forest:
    """A search index over the arrays from ``build_forest``. A *row* is the index of a distinct vector."""

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        trees, self._depth, self.dimension = arrays["shape"].tolist()
        self._vectors = arrays["vectors"].reshape(-1, self.dimension)
        self._ids = arrays["ids"]
        self._copies = arrays["copies"]
        self._id_starts = lengths_to_offsets(self._copies)
        self._directions = arrays["directions"].reshape(
            trees, self._depth, self.dimension
        )
        self._splits = arrays["splits"].reshape(trees, -1).tolist()
        self._members = arrays["members"].ravel()
        self._leaf_sizes = np.tile(
            np.diff(_node_bounds(len(self._vectors), self._depth)), trees
        )
        self._leaf_starts = lengths_to_offsets(self._leaf_sizes)

    def search(
        self, query: np.ndarray, exclude_id: int | None, k: int, leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and exact scores from ``leaves`` leaves, probing more if they hold too few."""
        queue = self._leaves(query)
        is_candidate = np.zeros(len(self._vectors), bool)
        while np.count_nonzero(is_candidate) < min(k + 1, len(is_candidate)):
            is_candidate[self._rows_of(np.fromiter(islice(queue, leaves), int))] = True
        return self._rerank(query, exclude_id, k, np.flatnonzero(is_candidate))[1:]

    def audit(
        self, query: np.ndarray, exclude_id: int | None, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the brute-force top ``k`` ids and scores, and the number of leaf probes needed to find each."""
        rows, ids, scores = self._rerank(
            query, exclude_id, k, np.arange(len(self._vectors))
        )
        queue, visited = self._leaves(query), 0
        probes_needed = np.full(len(self._vectors), np.iinfo(np.int64).max)
        while (probes_needed[rows] > visited).any():
            leaves = np.fromiter(islice(queue, max(visited, len(self._splits))), int)
            np.minimum.at(
                probes_needed,
                self._rows_of(leaves),
                visited + 1 + parent_indices(self._leaf_sizes[leaves]),
            )
            visited += len(leaves)
        return ids, scores, probes_needed[rows]

    def _leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order."""
        scaled = query / np.abs(query).max()
        projections = (self._directions @ (scaled / np.linalg.norm(scaled))).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            margin_sum, tree, node = heapq.heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - self._splits[tree][node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (margin_sum + abs(margin), tree, node ^ 1))
            yield (tree - 1 << self._depth) + node

    def _rows_of(self, leaves: np.ndarray) -> np.ndarray:
        return self._members[
            concat_ranges(self._leaf_starts[leaves], self._leaf_sizes[leaves])
        ]

    def _rerank(
        self, query: np.ndarray, exclude_id: int | None, k: int, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # Unlike a matrix product, this sums every row in the same order, so duplicates tie across shards.
        scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
        if len(rows) > k + 1:
            top_mask = scores >= np.partition(scores, -k - 1)[-k - 1]
            rows, scores = rows[top_mask], scores[top_mask]
        id_counts = np.minimum(self._copies[rows], k + 1)
        ids = self._ids[concat_ranges(self._id_starts[rows], id_counts)]
        rows = rows.repeat(id_counts)
        scores = scores.repeat(id_counts)
        order = np.lexsort([ids, -scores])
        top_k = order[ids[order] != exclude_id][:k]
        return rows[top_k], ids[top_k], scores[top_k]


def _node_bounds(count: int, level: int) -> np.ndarray:
    return np.arange((1 << level) + 1) * count >> level
