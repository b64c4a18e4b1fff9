"""Exact top-k inner product search within score windows, using an R-tree over one shard.

The tree is bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997). A
bounding box bounds each coordinate, and therefore its product with the query's coordinate. Summing
those bounds gives a lower and an upper bound on the score of every row in the box.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from catchment.llm.best_first import NO_SCORE, TopKResults, SearchQueues

NODE_ENTRIES = 32
_EMPTY_ENTRY = -1


@dataclass(frozen=True)
class Probes:
    """A batch of queries, each with several score windows from ``lows`` to ``highs`` inclusive.

    A probe matches rows with its own label if ``same_label`` is true, and rows with any other
    label otherwise. Its ``own_row`` is always excluded.
    """

    vectors: np.ndarray
    labels: np.ndarray
    own_row: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool


def sort_tile_order(points: np.ndarray) -> np.ndarray:
    """Return a sort order that groups nearby points into runs of ``NODE_ENTRIES``.

    Points are sorted along one axis and split into slabs, then each slab along the next axis, and
    so on. There are often more axes than splits, so the highest-variance axes are used first.
    """
    order = np.arange(len(points))
    axes = np.argsort(-points.var(axis=0), kind="stable")
    splits_left = ((len(points) - 1) // NODE_ENTRIES).bit_length()
    for axes_left, axis in zip(range(len(axes), 0, -1), axes):
        if not splits_left:
            break
        slab = np.arange(len(points)) // (NODE_ENTRIES << splits_left)
        order = order[np.lexsort((points[order, axis], slab))]
        splits_left -= -(-splits_left // axes_left)
    return order


class RTree:
    """An R-tree over labelled integer vectors. Leaves are stored first and the root last."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray):
        self._vectors = vectors
        self._labels = labels
        self.leaves_scored = 0
        # Append the label as an extra coordinate so that each box also bounds its labels.
        low = high = np.column_stack([vectors, labels])
        levels, child_offset = [], 0
        while not levels or len(low) > 1:
            order = sort_tile_order((low + high)[:, :-1])
            starts = np.arange(0, len(order), NODE_ENTRIES)
            entries = np.full(len(starts) * NODE_ENTRIES, _EMPTY_ENTRY)
            entries[: len(order)] = order + child_offset
            child_offset += len(order) if levels else 0
            low = np.minimum.reduceat(low[order], starts)
            high = np.maximum.reduceat(high[order], starts)
            levels.append((entries.reshape(-1, NODE_ENTRIES), low, high))
        self.leaf_count = len(levels[0][0])
        self._entries, self._low, self._high = map(np.concatenate, zip(*levels))

    def search(self, probes: Probes, k: int) -> tuple[np.ndarray, ...]:
        """Return the probe, window, row and score of the top k rows per probe and window.

        Ties go to the lower row index, so a box is pruned only if, for every window of the
        probe, it is strictly below the k-th score or outside the window.
        """
        num_probes, num_windows = probes.lows.shape
        results = TopKResults(probes.lows.ravel(), k)
        queues = SearchQueues(num_probes, len(self._entries))
        thresholds = results.floors.reshape(num_probes, num_windows)
        probe = np.arange(num_probes)
        node = np.full(num_probes, len(self._entries) - 1)
        while len(probe):
            is_leaf = node < self.leaf_count
            self._score(probes, probe[is_leaf], node[is_leaf], results)
            queues.push(
                *self._promising(probes, probe[~is_leaf], node[~is_leaf], thresholds)
            )
            min_thresholds = thresholds.min(
                axis=1, where=thresholds <= probes.highs, initial=-NO_SCORE
            )
            probe, node = queues.pop(min_thresholds)
        search_id, row, score = results.found()
        return *np.divmod(search_id, num_windows), row, score

    def _promising(
        self,
        probes: Probes,
        probe: np.ndarray,
        node: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each probe, child and score upper bound (``NO_SCORE`` for pruned children)."""
        pair, entry = np.nonzero(self._entries[node] != _EMPTY_ENTRY)
        probe = probe[pair]
        child = self._entries[node[pair], entry]
        low = self._low[child]
        high = self._high[child]
        label = probes.labels[probe]
        products = (
            low[:, :-1] * probes.vectors[probe],
            high[:, :-1] * probes.vectors[probe],
        )
        min_score = np.minimum(*products).sum(axis=1)
        max_score = np.maximum(*products).sum(axis=1)
        upper_bound = np.minimum(max_score[:, None], probes.highs[probe])
        feasible = upper_bound >= np.maximum(min_score[:, None], thresholds[probe])
        if probes.same_label:
            label_mask = (low[:, -1] <= label) & (label <= high[:, -1])
        else:
            label_mask = (low[:, -1] != label) | (label != high[:, -1])
        return (
            probe,
            child,
            upper_bound.max(
                axis=1, where=feasible & label_mask[:, None], initial=NO_SCORE
            ),
        )

    def _score(
        self, probes: Probes, probe: np.ndarray, leaf: np.ndarray, results: TopKResults
    ) -> None:
        self.leaves_scored += len(leaf)
        rows = self._entries[leaf]
        scores = np.einsum("prd,pd->pr", self._vectors[rows], probes.vectors[probe])
        label_mask = (
            self._labels[rows] == probes.labels[probe, None]
        ) == probes.same_label
        scores[
            ~label_mask | (rows == _EMPTY_ENTRY) | (rows == probes.own_row[probe, None])
        ] = NO_SCORE
        num_windows = probes.highs.shape[1]
        scores = scores[:, None]
        window_scores = np.where(
            scores <= probes.highs[probe, :, None], scores, NO_SCORE
        )
        search_id = (probe[:, None] * num_windows + np.arange(num_windows)).ravel()
        results.offer(
            search_id,
            window_scores.reshape(-1, NODE_ENTRIES),
            np.repeat(rows, num_windows, axis=0),
        )
