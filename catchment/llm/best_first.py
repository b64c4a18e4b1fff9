"""State for a batch of best-first searches that run in lockstep over the same tree.

At every step, each search expands its own most promising node. It therefore visits the same nodes
as it would on its own, while the computation is vectorised across all searches.
"""

from __future__ import annotations

import numpy as np

# Sentinel that is lower than any score and can be negated without overflow.
NO_SCORE = -np.iinfo(np.int64).max


class SearchQueues:
    """A priority queue of pending nodes for each search, ordered by their score upper bounds."""

    def __init__(self, num_searches: int, nodes: int):
        self._bounds = np.full((num_searches, nodes), NO_SCORE)
        self._running = np.arange(num_searches)

    def push(
        self, search_ids: np.ndarray, node_ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        self._bounds[search_ids, node_ids] = bounds

    def pop(self, min_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pop the best node of each active search, and return the search ids and node ids.

        A search terminates when its best bound is strictly below its minimum score.
        """
        node_ids = self._bounds[self._running].argmax(axis=1)
        is_active = self._bounds[self._running, node_ids] >= min_scores[self._running]
        self._running, node_ids = self._running[is_active], node_ids[is_active]
        self._bounds[self._running, node_ids] = NO_SCORE
        return self._running, node_ids


class TopKResults:
    """The top k rows seen by each search, ordered by descending score and then ascending row.

    ``floors`` holds the minimum score a row needs to qualify, which rises to the k-th best score.
    """

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = np.maximum(min_scores, NO_SCORE + 1)
        self._scores = np.full((len(min_scores), k), NO_SCORE)
        self._rows = np.zeros((len(min_scores), k), np.intp)

    def offer(
        self, search_ids: np.ndarray, scores: np.ndarray, rows: np.ndarray
    ) -> None:
        """Merge candidates ``rows[i]`` with ``scores[i]`` into the top k of ``search_ids[i]``.

        ``search_ids`` must not contain duplicates.
        """
        qualifies = scores >= self.floors[search_ids, None]
        to_update = np.flatnonzero(qualifies.any(axis=1))
        search_ids = search_ids[to_update]
        scores = np.hstack(
            [
                self._scores[search_ids],
                np.where(qualifies[to_update], scores[to_update], NO_SCORE),
            ]
        )
        rows = np.hstack([self._rows[search_ids], rows[to_update]])
        top_idx = np.lexsort((rows, -scores))[:, : self._scores.shape[1]]
        self._scores[search_ids] = np.take_along_axis(scores, top_idx, 1)
        self._rows[search_ids] = np.take_along_axis(rows, top_idx, 1)
        self.floors[search_ids] = np.maximum(
            self.floors[search_ids], self._scores[search_ids, -1]
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the search id, row and score of every top-k result."""
        search_ids, ranks = np.nonzero(self._scores > NO_SCORE)
        return (
            search_ids,
            self._rows[search_ids, ranks],
            self._scores[search_ids, ranks],
        )
