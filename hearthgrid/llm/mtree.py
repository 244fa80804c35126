"""M-tree index (Ciaccia, Patella and Zezula, 1997) used by each task to search a shard of vectors.

The inner product is not a metric, so vectors are augmented with one coordinate that equalises their
norms and is zero for queries. Nearest-neighbour search in the augmented space is then equivalent to
maximum inner product search.
"""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

LEAF_ENTRIES = 256
ROUTING_ENTRIES = 32
# Widen bounds by this fraction of the vector norms so rounding errors never prune a valid result.
PRUNING_TOLERANCE = 1e-6
EXACT_DOUBLE_LIMIT = 2.0**52


class Page(NamedTuple):
    """An M-tree node holding row indices and their distances to the parent routing vector.

    Each entry of an internal page has a child page whose vectors lie within its covering radius.
    """

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list["Page"]


class TopKResults:
    """Running top `k` rows per query, ranked by score, then row. Empty slots hold `no_row`."""

    def __init__(self, n_queries: int, k: int, sentinel_row: int, dtype: np.dtype):
        min_score = np.iinfo(dtype).min if dtype.kind == "i" else -np.inf
        self.scores = np.full((n_queries, k), min_score, dtype)
        self.rows = np.full((n_queries, k), sentinel_row)
        self.no_row = sentinel_row

    def offer(
        self,
        query_indices: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ):
        """Merge the scores selected by `mask` and return the indices of the updated queries."""
        kth_score = self.scores[query_indices, -1:]
        kth_row = self.rows[query_indices, -1:]
        is_better = mask & (
            (scores > kth_score) | ((scores == kth_score) & (rows < kth_row))
        )
        query_pos, entry_pos = np.nonzero(is_better)
        updated = np.unique(query_indices[query_pos])
        k = self.rows.shape[1]
        all_queries = np.concatenate([np.repeat(updated, k), query_indices[query_pos]])
        all_scores = np.concatenate(
            [self.scores[updated].ravel(), scores[query_pos, entry_pos]]
        )
        all_rows = np.concatenate([self.rows[updated].ravel(), rows[entry_pos]])
        sort_order = np.lexsort((-all_rows, all_scores, all_queries))
        group_ends = np.searchsorted(all_queries[sort_order], updated, side="right")
        top_k = sort_order[group_ends[:, None] - 1 - np.arange(k)]
        self.scores[updated], self.rows[updated] = all_scores[top_k], all_rows[top_k]
        return updated


class MTree:
    """A bulk-loaded M-tree over the rows of a matrix of 64-bit integers or doubles."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.floats = vectors.astype(np.float64)
        squared_norms = np.square(self.floats).sum(axis=1)
        self.length = np.sqrt(squared_norms.max())
        self.points = np.column_stack(
            [self.floats, np.sqrt(squared_norms.max() - squared_norms)]
        )
        all_rows = np.arange(len(vectors))
        self.root = self._route([(0, all_rows)], parent=0)
        self.n_scored = 0

    def _distances(self, rows: np.ndarray, row: int) -> np.ndarray:
        return np.linalg.norm(self.points[rows] - self.points[row], axis=1)

    def _clusters(self, rows: np.ndarray) -> list[np.ndarray]:
        """Cluster rows around evenly spaced seeds.

        Oversized clusters are split evenly, since no seed can separate duplicate vectors.
        """
        n_seeds = min(ROUTING_ENTRIES, 2 * len(rows) // LEAF_ENTRIES + 1)
        seeds = rows[np.linspace(0, len(rows) - 1, n_seeds).astype(int)]
        nearest_seed = (self.points[rows] @ self.points[seeds].T).argmax(axis=1)
        clusters = []
        for seed in np.unique(nearest_seed):
            members = rows[nearest_seed == seed]
            clusters += np.array_split(
                members, n_seeds if 4 * len(members) > 3 * len(rows) else 1
            )
        return clusters

    def _page(self, rows: np.ndarray, parent: int) -> Page:
        if len(rows) <= LEAF_ENTRIES:
            return Page(rows, self._distances(rows, parent), np.zeros(len(rows)), [])
        clusters = [(members, self.points[members]) for members in self._clusters(rows)]
        return self._route(
            [(m[(p @ p.mean(axis=0)).argmax()], m) for m, p in clusters], parent
        )

    def _route(self, clusters: list[tuple[int, np.ndarray]], parent: int) -> Page:
        centres = np.array([centre for centre, _ in clusters])
        radii = [self._distances(members, centre).max() for centre, members in clusters]
        children = [self._page(members, centre) for centre, members in clusters]
        return Page(
            centres, self._distances(centres, parent), np.array(radii), children
        )

    def _scores(
        self, queries: np.ndarray, norms: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute inner products. Integer results are exact and saturate at the int64 limits."""
        self.n_scored += len(queries) * len(rows)
        if (
            self.vectors.dtype.kind == "f"
            or norms.max() * self.length < EXACT_DOUBLE_LIMIT
        ):
            return (queries.astype(np.float64) @ self.floats[rows].T).astype(
                self.vectors.dtype
            )
        exact_scores = queries.astype(object) @ self.vectors[rows].astype(object).T
        return np.clip(exact_scores, -(2**63), 2**63 - 1).astype(np.int64)

    def search(
        self, queries: np.ndarray, k: int, query_ids: np.ndarray, row_ids: np.ndarray
    ) -> TopKResults:
        """Find the top `k` rows per query by best-first search, excluding rows with the query's id.

        Queries share one priority queue, so a page is read once for all queries whose results it
        could still improve.
        """
        top_k = TopKResults(len(queries), k, len(self.vectors), self.vectors.dtype)
        norms = np.linalg.norm(queries.astype(np.float64), axis=1)
        slack = PRUNING_TOLERANCE * (norms + self.length)
        search_radii = np.full(len(queries), np.inf)

        def to_distances(scores: np.ndarray, active: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(norms[active, None] ** 2 + self.length**2 - 2.0 * scores, 0)
            )

        all_queries = np.arange(len(queries))
        tiebreaker = count()
        root_dist = to_distances(
            self._scores(queries, norms, self.root.rows), all_queries
        )[:, 0]
        queue = [
            (
                0.0,
                next(tiebreaker),
                self.root.children[0],
                self.root.radii[0],
                all_queries,
                root_dist,
            )
        ]
        while queue:
            *_, page, radius, active, parent_dist = heapq.heappop(queue)
            in_range = parent_dist - radius <= search_radii[active]
            active, parent_dist = active[in_range], parent_dist[in_range]
            # The triangle inequality gives a lower bound per entry without computing new distances.
            lower_bounds = (
                np.abs(parent_dist[:, None] - page.parent_distances) - page.radii
            )
            is_candidate = lower_bounds <= search_radii[active, None]
            active, entries = active[is_candidate.any(axis=1)], np.flatnonzero(
                is_candidate.any(axis=0)
            )
            if not len(entries):
                continue
            rows = page.rows[entries]
            scores = self._scores(queries[active], norms[active], rows)
            if not page.children:
                updated = top_k.offer(
                    active, rows, scores, query_ids[active, None] != row_ids[rows]
                )
                search_radii[updated] = (
                    to_distances(top_k.scores[updated, -1:], updated)[:, 0]
                    + slack[updated]
                )
                search_radii[
                    updated[np.abs(top_k.scores[updated, -1].astype(float)) >= 2.0**63]
                ] = np.inf
                continue
            distances = to_distances(scores, active)
            nearest = distances.argmin(axis=1)
            for column, entry in enumerate(entries):
                child = page.children[entry]
                radius = page.radii[entry]
                child_dist = distances[:, column]
                # Defer queries that are closer to another child, whose results may prune this one.
                for deferred, mask in enumerate((nearest == column, nearest != column)):
                    if (
                        mask := mask & (child_dist - radius <= search_radii[active])
                    ).any():
                        priority = (
                            max(child_dist[mask].min() - radius, 0),
                            deferred,
                            next(tiebreaker),
                        )
                        heapq.heappush(
                            queue,
                            (*priority, child, radius, active[mask], child_dist[mask]),
                        )
        return top_k
