"""BK-trees over 64-bit fingerprints, stored as flat arrays for cheap serialization."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from salesmart.llm.support import arrays

_NUM_DISTANCES = 65
_VISITS_PER_STEP = 200_000


class BKForest(NamedTuple):
    """A collection of BK-trees. Each child is keyed by its Hamming distance to its parent.

    ``edges`` holds the sorted edge keys, encoded as ``parent * 65 + distance``, and is parallel to
    ``children``. ``trees`` holds the sorted tree ids and is parallel to ``roots``.
    """

    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray
    trees: np.ndarray
    roots: np.ndarray

    @classmethod
    def build(cls, tree_ids: np.ndarray, fingerprints: np.ndarray) -> "BKForest":
        """Build the forest level by level from unsigned fingerprints sorted by tree id."""
        is_root = arrays.run_starts(tree_ids)
        roots = np.flatnonzero(is_root)
        pending = np.flatnonzero(~is_root)
        parents = roots[np.cumsum(is_root) - 1][pending]
        edges, children = [pending[:0]], [pending[:0]]
        while len(pending):
            distances = np.bitwise_count(fingerprints[pending] ^ fingerprints[parents])
            keys, first_idx, inverse = np.unique(
                parents * _NUM_DISTANCES + distances,
                return_index=True,
                return_inverse=True,
            )
            edges.append(keys)
            children.append(pending[first_idx])
            parents = np.delete(pending[first_idx][inverse], first_idx)
            pending = np.delete(pending, first_idx)
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(fingerprints, edges[order], children[order], tree_ids[roots], roots)

    def search(
        self, tree_ids: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) indices for same-tree matches within ``radius`` bits.

        By the triangle inequality, only edges within ``radius`` of the query's distance to a node
        can lead to a match, so all others are pruned.
        """
        tree_idx = arrays.find_sorted(self.trees, tree_ids)
        stack = [(np.flatnonzero(tree_idx >= 0), self.roots[tree_idx[tree_idx >= 0]])]
        while stack:
            queries, nodes = stack.pop()
            distances = np.bitwise_count(
                fingerprints[queries] ^ self.fingerprints[nodes]
            ).astype(int)
            yield queries[distances <= radius], nodes[distances <= radius]
            min_keys = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_keys = nodes * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            edge_starts = np.searchsorted(self.edges, min_keys)
            counts = np.searchsorted(self.edges, max_keys, side="right") - edge_starts
            queries = np.repeat(queries, counts)
            nodes = self.children[arrays.concat_ranges(edge_starts, counts)]
            for start in range(0, len(nodes), _VISITS_PER_STEP):
                batch = slice(start, start + _VISITS_PER_STEP)
                stack.append((queries[batch], nodes[batch]))
