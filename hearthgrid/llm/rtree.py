"""Per-task set similarity search over one block of sets, using an R-tree of their count vectors.

Shingles are hashed into groups, and each set is represented as a point by its per-group counts. For
two sets, the sum of the element-wise minima is an upper bound on the intersection size, and the sum
of the maxima is a lower bound on the union size. Bounding boxes extend these bounds to all sets
under a node (Zhang, Li, Wang, Zhang, Xing and Yuan, 2017). Candidate pairs that survive pruning are
verified against the actual shingles.
"""

import numpy as np

from hearthgrid.llm.batches import lengths_to_offsets, segment_sums, segment_indices
from hearthgrid.llm.shingles import Sets
from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

GROUPS = 64
FANOUT = 16


class RTree:
    """A packed R-tree, in which the children of node `i` start at `i * FANOUT` one level down."""

    def __init__(self, points: np.ndarray):
        self.order = self._tile(points, np.arange(len(points)))
        lower = upper = points[self.order]
        self.levels = [(lower, upper)]
        while len(lower) > FANOUT:
            starts = np.arange(0, len(lower), FANOUT)
            lower = np.minimum.reduceat(lower, starts)
            upper = np.maximum.reduceat(upper, starts)
            self.levels.insert(0, (lower, upper))

    def _tile(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Order rows for spatial locality by recursively splitting on the highest-variance axis."""
        if len(rows) <= FANOUT:
            return rows
        rows = rows[
            points[rows, points[rows].var(axis=0).argmax()].argsort(kind="stable")
        ]
        split = 1 << ((len(rows) - 1).bit_length() - 1)
        return np.concatenate(
            [self._tile(points, rows[:split]), self._tile(points, rows[split:])]
        )

    def search(
        self, query: np.ndarray, percent: int, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return indices in `candidate_mask` whose Jaccard upper bound is at least `percent`%."""
        nodes = np.zeros(1, np.int64)
        for depth, (lower, upper) in enumerate(self.levels, 1):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(lower)]
            if depth == len(self.levels):
                nodes = nodes[candidate_mask[self.order[nodes]]]
            max_overlap = np.minimum(upper[nodes], query).sum(axis=1)
            min_union = np.maximum(lower[nodes], query).sum(axis=1)
            nodes = nodes[100 * max_overlap >= percent * min_union]
        return self.order[nodes]


class ShingleSetIndex:
    """A similarity index over a block of sets. Any set can be queried against the `indexed` ones.

    A shingle unique to one set in the block contributes only to unions. It is counted on separate
    axes for queries and indexed points, which tightens the bounds for near-duplicates. For
    verification, each set is delta-encoded against the majority set (the shingles found in most
    sets), so near-duplicates have small deltas.
    """

    def __init__(self, sets: Sets, indexed: np.ndarray, percent: int):
        self.sizes = sets.sizes
        self.indexed = np.flatnonzero(indexed)
        self.percent = percent
        n_sets = len(self.sizes)
        set_ids = np.repeat(np.arange(n_sets), self.sizes)
        _, codes, doc_freq = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[codes] > 1

        axes = np.where(is_shared, sets.hashes.view(np.int64) % GROUPS, GROUPS)
        counts = np.bincount(
            set_ids * (GROUPS + 2) + axes, minlength=n_sets * (GROUPS + 2)
        )
        points = counts.astype(np.int32).reshape(n_sets, GROUPS + 2)
        self.queries = points[:, [*range(GROUPS), GROUPS + 1, GROUPS]]
        self.tree = RTree(points[self.indexed])

        majority_mask = doc_freq > max(n_sets // 2, 1)
        in_majority = majority_mask[codes]
        is_missing = np.ones((n_sets, majority_mask.sum()), bool)
        is_missing[
            set_ids[in_majority], (np.cumsum(majority_mask) - 1)[codes[in_majority]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        rows = np.concatenate([set_ids[is_shared & ~in_majority], missing_rows])
        deltas = np.concatenate(
            [
                codes[is_shared & ~in_majority],
                np.flatnonzero(majority_mask)[missing_cols],
            ]
        )
        self.changes = deltas[rows.argsort(kind="stable")]
        self.n_changes = np.bincount(rows, minlength=n_sets)
        self.starts = lengths_to_offsets(self.n_changes)
        self.from_usual = self.n_changes + points[:, GROUPS]
        self.marks = np.zeros(len(doc_freq), bool)

    def _overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        delta = self.changes[self.starts[row] : self.starts[row + 1]]
        lengths = self.n_changes[candidates]
        self.marks[delta] = True
        in_delta = self.marks[
            self.changes[segment_indices(self.starts[candidates], lengths)]
        ]
        self.marks[delta] = False
        delta_overlaps = segment_sums(in_delta, lengths_to_offsets(lengths))
        hamming_distances = (
            self.from_usual[row] + self.from_usual[candidates] - 2 * delta_overlaps
        )
        return (self.sizes[row] + self.sizes[candidates] - hamming_distances) // 2

    def partners(
        self, row: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indexed sets in `candidate_mask` similar to `row`, with their Jaccard scores."""
        candidates = self.indexed[
            self.tree.search(
                self.queries[row], self.percent, candidate_mask[self.indexed]
            )
        ]
        overlaps = self._overlaps(row, candidates)
        unions = self.sizes[row] + self.sizes[candidates] - overlaps
        is_similar = 100 * overlaps >= self.percent * unions
        return candidates[is_similar], overlaps[is_similar] / unions[is_similar]
