"""Task-local Hamming distance search with a Gray-order hierarchical index (Tang et al., EDBT 2015).

When sorted by Gray rank, adjacent fingerprints share most of their leading bits, even at boundaries
where binary order would flip them all. A tree is built over that order. Each node stores the bits
common to all fingerprints in its subtree, excluding those stored by an ancestor. A query accumulates
its Hamming distance to those patterns as it descends, and prunes a subtree once it exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 4

# Maximum queries per traversal step. This bounds memory use regardless of the number of pairs.
BATCH_SIZE = 1 << 14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """Index over distinct unsigned fingerprints, stored in Gray order as `leaves`."""

    def __init__(self, fingerprints: np.ndarray):
        self.leaves = fingerprints[np.argsort(gray_rank(fingerprints))]
        # Node patterns and masks for each level, bottom-up. Each row holds the children of one node.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        patterns = self.leaves
        masks = ~np.zeros_like(self.leaves)
        while len(patterns) > 1:
            patterns = _group_siblings(patterns)
            masks = _group_siblings(masks)
            parent_masks = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            self._levels.append((patterns, masks & ~parent_masks[:, None]))
            patterns, masks = patterns[:, 0], parent_masks

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (leaf index, earlier leaf index) for all pairs within Hamming distance `max_distance`."""
        queries = np.arange(1, len(self.leaves))
        # Every leaf matches the root's pattern, so each query starts there at distance zero.
        stack = [
            (
                len(self._levels),
                queries,
                np.zeros_like(queries),
                np.zeros_like(queries, np.uint8),
            )
        ]
        while stack:
            height, queries, nodes, distances = stack.pop()
            if not height:
                yield queries, nodes
            elif len(queries) > BATCH_SIZE:
                halves = (
                    np.array_split(column, 2) for column in (queries, nodes, distances)
                )
                stack.extend((height, *half) for half in zip(*halves))
            else:
                patterns, masks = (
                    column.take(nodes, axis=0) for column in self._levels[height - 1]
                )
                increments = np.bitwise_count(
                    (self.leaves[queries, None] ^ patterns) & masks
                )
                child_distances = (distances[:, None] + increments).ravel()
                candidates = np.flatnonzero(child_distances <= max_distance)
                parents, child_offsets = np.divmod(candidates, FANOUT)
                queries, children = (
                    queries[parents],
                    nodes[parents] * FANOUT + child_offsets,
                )
                is_earlier = children * FANOUT ** (height - 1) < queries
                stack.append(
                    (
                        height - 1,
                        queries[is_earlier],
                        children[is_earlier],
                        child_distances[candidates[is_earlier]],
                    )
                )

    def components(self, max_distance: int) -> np.ndarray:
        """Map each leaf to the first leaf of its connected component, linking leaves within `max_distance` bits."""
        roots = np.arange(len(self.leaves))
        for left, right in self.near_pairs(max_distance):
            while (needs_merge := roots[left] != roots[right]).any():
                left = roots[left[needs_merge]]
                right = roots[right[needs_merge]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(ancestors := roots[roots], roots):
                    roots = ancestors
        return self.leaves[roots]


def _group_siblings(nodes: np.ndarray) -> np.ndarray:
    return np.pad(nodes, (0, -len(nodes) % FANOUT), "edge").reshape(-1, FANOUT)
