"""Exact maximum inner-product search over the sparse integer vectors of one shard.

The score of any row in a ball is at most ``query . centroid + |query| * radius`` (Ram and Gray,
"Maximum inner-product search using cone trees", 2012). Sparse rows differ mostly in terms absent
from the query, so both norms are computed only over the terms that the query and the ball share.
Centroids are rounded to integers before distances are measured from them, and norms are rounded
up, so each upper bound is an integer and rounding can never make it too small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from catchment.kernels.arrays import expand_ranges, rank_in_run, run_starts
from catchment.llm.best_first import TopKResults, SearchQueues

LEAF_SIZE = 8
_ROOT = 1


@dataclass(frozen=True)
class SparseRows:
    """``count`` non-negative sparse vectors in COO format, as (row, term, value) entries."""

    count: int
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        return SparseRows(
            self.count, self.row[indices], self.term[indices], self.value[indices]
        )


def ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.sqrt(squares).astype(np.int64)
    while (too_small := roots * roots < squares).any():
        roots += too_small
    return roots


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    totals = np.zeros(num_groups, np.int64)
    np.add.at(totals, groups, values)
    return totals


class _Level:
    """The balls at one depth of the tree. A *run* is the entries for one term in one ball."""

    def __init__(self, rows: SparseRows, row_to_ball: np.ndarray):
        downcast_ids = row_to_ball.astype(np.min_scalar_type(row_to_ball.max()))
        self.rows = rows = rows.take(downcast_ids[rows.row].argsort(kind="stable"))
        self._ball_of_row = row_to_ball
        self._sizes = np.bincount(row_to_ball)
        is_run_start = run_starts(downcast_ids[rows.row], rows.term)
        self.firsts = np.flatnonzero(is_run_start)
        self._run = np.cumsum(is_run_start) - 1
        self.ball, self.term = (
            row_to_ball[rows.row[self.firsts]],
            rows.term[self.firsts],
        )
        self.centroid = (
            np.add.reduceat(rows.value, self.firsts) // self._sizes[self.ball]
        )
        self.reach = np.maximum.reduceat(rows.value, self.firsts) - self.centroid
        self.from_centroid = self._squared_distances(self.centroid)

    def _squared_distances(self, point: np.ndarray) -> np.ndarray:
        """Return each row's squared distance to its ball's point, given as one coordinate per run."""
        rows = self.rows
        row_sums = _sum_by_group(
            rows.row, rows.value * (rows.value - 2 * point[self._run]), rows.count
        )
        return (
            row_sums
            + _sum_by_group(self.ball, point * point, len(self._sizes))[
                self._ball_of_row
            ]
        )

    def _ranks(self, sort_key: np.ndarray) -> np.ndarray:
        order = np.lexsort((sort_key, self._ball_of_row))
        ranks = np.empty_like(sort_key)
        ranks[order] = rank_in_run(self._ball_of_row[order])
        return ranks

    def _from_farthest(self, distances: np.ndarray) -> np.ndarray:
        entries = np.flatnonzero((self._ranks(-distances) == 0)[self.rows.row])
        pivot = np.zeros(len(self.firsts), np.int64)
        pivot[self._run[entries]] = self.rows.value[entries]
        return self._squared_distances(pivot)

    def halves(self) -> np.ndarray:
        """Return each row's child ball, using a median split between two far-apart pivot rows."""
        pivot_distances = self._from_farthest(self.from_centroid)
        ranks = self._ranks(pivot_distances - self._from_farthest(pivot_distances))
        return 2 * self._ball_of_row + (2 * ranks >= self._sizes[self._ball_of_row])


class BallTree:
    """A balanced tree over rows with term ids below ``terms``. Ball n has children 2n and 2n + 1."""

    def __init__(self, rows: SparseRows, terms: int):
        self._terms, self.leaves_scored = terms, 0
        self.leaf_count = 1 << ((rows.count - 1) // LEAF_SIZE).bit_length()
        self._squared_radius = np.zeros(2 * self.leaf_count, np.int64)
        rows = rows.take(rows.term.argsort(kind="stable"))
        ball, runs = np.full(rows.count, _ROOT), []
        while True:
            level = _Level(rows, ball)
            np.maximum.at(self._squared_radius, ball, level.from_centroid)
            runs.append((level.ball * terms + level.term, level.centroid, level.reach))
            if ball[0] >= self.leaf_count:
                break
            rows, ball = level.rows, level.halves()
        self._keys, self._centroid, self._reach = map(np.concatenate, zip(*runs))

        self._first_leaf_run = len(self._keys) - len(level.firsts)
        self._entries = level.rows
        self._offsets = np.append(level.firsts, len(rows.row))
        by_leaf = np.argsort(ball)
        self._seat = np.empty(rows.count, np.intp)
        self._seat[by_leaf] = rank_in_run(ball[by_leaf])
        self._members = np.zeros((2 * self.leaf_count, LEAF_SIZE), np.intp)
        self._members[ball, self._seat] = np.arange(rows.count)

    def search(
        self, queries: SparseRows, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return (query, row, score) arrays for each query's top k rows meeting its minimum score.

        ``min_scores`` must be positive, and the entries of ``queries`` must be sorted by query.
        Ties go to the lower row index.
        """
        offsets = np.searchsorted(queries.row, np.arange(queries.count + 1))

        def match_terms(query: np.ndarray, ball: np.ndarray) -> tuple[np.ndarray, ...]:
            """Return the pair index, run and query weight for each term a query and ball share."""
            pair, entry = expand_ranges(offsets[query], offsets[query + 1])
            key = ball[pair] * self._terms + queries.term[entry]
            run = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            matched = np.flatnonzero(self._keys[run] == key)
            return pair[matched], run[matched], queries.value[entry[matched]]

        top_k = TopKResults(min_scores, k)
        queues = SearchQueues(queries.count, 2 * self.leaf_count)
        query, ball = np.arange(queries.count), np.full(queries.count, _ROOT)
        while len(query):
            at_leaf = ball >= self.leaf_count
            query_ids, leaf = query[at_leaf], ball[at_leaf]
            scores = self._scores(leaf, *match_terms(query_ids, leaf))
            top_k.offer(query_ids, scores, self._members[leaf])
            query_ids = query[~at_leaf].repeat(2)
            child = (2 * ball[~at_leaf, None] + [0, 1]).ravel()
            queues.push(
                query_ids, child, self._bounds(child, *match_terms(query_ids, child))
            )
            query, ball = queues.pop(top_k.floors)
        return top_k.found()

    def _bounds(
        self, ball: np.ndarray, pair: np.ndarray, run: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        projected_sq_radius = _sum_by_group(
            pair, np.square(self._reach[run]), len(ball)
        )
        radius = ceil_sqrt(np.minimum(self._squared_radius[ball], projected_sq_radius))
        query_norm = ceil_sqrt(_sum_by_group(pair, weight * weight, len(ball)))
        return (
            _sum_by_group(pair, weight * self._centroid[run], len(ball))
            + query_norm * radius
        )

    def _scores(
        self, leaf: np.ndarray, pair: np.ndarray, run: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        """Return the exact score for every slot in each leaf. Empty slots score 0."""
        self.leaves_scored += len(leaf)
        run = run - self._first_leaf_run
        match_idx, entry = expand_ranges(self._offsets[run], self._offsets[run + 1])
        slot = pair[match_idx] * LEAF_SIZE + self._seat[self._entries.row[entry]]
        products = weight[match_idx] * self._entries.value[entry]
        return _sum_by_group(slot, products, len(leaf) * LEAF_SIZE).reshape(
            -1, LEAF_SIZE
        )
