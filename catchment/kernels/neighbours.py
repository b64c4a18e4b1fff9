"""k-nearest-neighbour search for one batch of query points against one tile of targets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa

from catchment.kernels.arrays import list_array, matrix, rank_in_run

# Distances are rounded to whole units before comparison, so targets within this margin may tie.
TIE_MARGIN = 1.001
# Ranges are indexed as an extra axis, scaled so that one step exceeds any search radius.
RANGE_SCALE = 2.0**200
_MAX_DISTANCE = RANGE_SCALE / 2

LEAF_POINTS = 12
QUERY_BATCH_SIZE = 2_048
MAX_LEAF_VISITS = 200_000
CROWDED_NODES = 8
INITIAL_SEARCH_RADIUS = 4_096.0
# In approximate mode, queries in the same grid cell share one search if there are enough of them.
# Cell sizes are tried in order, fetching SHARED_CANDIDATES * k candidates per cell.
SHARED_CELL_SIZES = (4_096.0, 1_024.0)
MIN_QUERIES_TO_SHARE = 6
SHARED_CANDIDATES = 4


@dataclass(frozen=True)
class SearchConfig:
    """Parameters of a nearest-neighbour search.

    ``axes`` names the coordinate columns. Distances are great-circle if a ``sphere`` radius is
    set, and Euclidean otherwise. If ``ranged``, a query matches only targets whose ``_first`` to
    ``_last`` range includes its ``_at``. ``tolerance`` is the (relative, absolute) error by which
    each reported distance may exceed the true distance at the same rank.
    """

    k: int
    axes: tuple[str, ...]
    fields: tuple[str, ...]
    sphere: float | None
    ranged: bool
    tolerance: tuple[float, float] | None

    def coordinates(self, table: pa.Table, range_column: str) -> np.ndarray:
        """Return each row's coordinates, with the scaled range as the last axis if ``ranged``."""
        columns = matrix(table, [*self.axes, *([range_column] if self.ranged else [])])
        columns[len(self.axes) :] *= RANGE_SCALE
        return columns.T.copy()

    def distance(self, chord: np.ndarray) -> np.ndarray:
        if self.sphere is None:
            return chord
        return 2 * self.sphere * np.arcsin(np.minimum(1.0, chord / (2 * self.sphere)))

    def worth_looking(self, kth_distance: np.ndarray) -> np.ndarray:
        """Return the Euclidean radius within which an unvisited target could affect the result."""
        rtol, atol = self.tolerance or (0.0, 0.0)
        radius = np.maximum(0.0, kth_distance - atol) / (1 + rtol) + TIE_MARGIN
        if self.sphere is None:
            return np.minimum(radius, _MAX_DISTANCE)
        return (
            2 * self.sphere * np.sin(np.minimum(radius / (2 * self.sphere), np.pi / 2))
            + 1e-6
        )


@dataclass(frozen=True)
class BoxTree:
    """A binary tree of bounding boxes, rooted at node 0. Internal nodes have a ``leaf`` of -1."""

    leaf: np.ndarray
    children: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def _squared_gap(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        offset = np.minimum(
            np.maximum(points, self.low.take(node, 0)), self.high.take(node, 0)
        )
        offset -= points
        return np.einsum("ij,ij->i", offset, offset)

    def near_leaf(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Descend to a leaf by always taking the nearer child. Nodes must have equal height."""
        while self.leaf[node[0]] < 0:
            left, right = self.children.take(node, 0).T
            left_is_nearer = self._squared_gap(points, left) <= self._squared_gap(
                points, right
            )
            node = np.where(left_is_nearer, left, right)
        return self.leaf[node]

    def in_reach(
        self,
        points: np.ndarray,
        radius: np.ndarray,
        shrink_radius: Callable | None = None,
    ) -> np.ndarray:
        """Return point and leaf indices for every leaf within a point's search ``radius``.

        During traversal, ``shrink_radius`` is called with the point and node indices of points
        that have many nodes in range. It must return the updated radius of every point.
        """
        query = np.arange(len(points))
        node = np.zeros(len(points), int)
        hits = [np.empty((2, 0), int)]
        while len(query):
            dist_sq = self._squared_gap(points.take(query, 0), node)
            in_radius = np.flatnonzero(dist_sq <= np.square(radius[query]))
            leaf = self.leaf[node[in_radius]]
            hits.append(np.stack([query[in_radius[leaf >= 0]], leaf[leaf >= 0]]))
            query = query[in_radius[leaf < 0]]
            node = node[in_radius[leaf < 0]]
            if (
                shrink_radius
                and (dense := np.bincount(query)[query] > CROWDED_NODES).any()
            ):
                radius = shrink_radius(query[dense], node[dense])
            query = np.repeat(query, 2)
            node = self.children.take(node, 0).ravel()
        return np.concatenate(hits, axis=1)


class TargetIndex:
    """A k-d tree over one tile's targets, indexed in id order to break ties."""

    def __init__(self, config: SearchConfig, table: pa.Table):
        self.search = config
        self._table = table = table.sort_by(config.fields[0])
        # Among targets with identical coordinates and range, only the k lowest ids can be selected.
        range_columns = ("_first", "_last") if config.ranged else ()
        keys = [table[name].to_numpy() for name in (*config.axes, *range_columns)]
        order = np.lexsort(keys)
        eligible = order[rank_in_run(*(key[order] for key in keys)) < config.k]
        self.fields = [table[name].combine_chunks() for name in config.fields]
        self.tree = None
        if len(eligible):
            self._plant(
                eligible,
                *(config.coordinates(table, end) for end in ("_first", "_last")),
            )
            self.columns = [key[self.members] for key in keys]
            self.columns[0][self.is_padding] = np.inf

    def _plant(self, eligible: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Build the tree level by level, padding leaves to equal size with duplicate targets."""
        depth = max(
            0, (len(eligible) // max(LEAF_POINTS, 2 * self.search.k)).bit_length() - 1
        )
        n_slots = -(-len(eligible) >> depth) << depth
        target = eligible[np.arange(n_slots) * len(eligible) // n_slots]
        low = low[target].T.copy()
        high = high[target].T.copy()
        slot = np.arange(n_slots)[None]
        for _ in range(depth):
            values = low.take(slot, 1)
            spatial = values[: len(self.search.axes)]
            split_coords = spatial[
                np.ptp(spatial, axis=2).argmax(axis=0), np.arange(len(slot))
            ]
            if self.search.ranged:
                # Split on the range axis before the spatial axes when ranges are mostly disjoint.
                first, last = values[-1], high[-1].take(slot)
                disjoint = 4 * (last - first).mean(axis=1) < last.max(
                    axis=1
                ) - first.min(axis=1)
                order = np.lexsort((split_coords, first * disjoint[:, None]))
            else:
                order = np.argpartition(split_coords, slot.shape[1] // 2)
            slot = np.take_along_axis(slot, order, 1).reshape(2 * len(slot), -1)

        self.members, self.is_padding = target[slot], (rank_in_run(target) > 0)[slot]
        lows = [low.take(slot, 1).min(axis=2).T]
        highs = [high.take(slot, 1).max(axis=2).T]
        for _ in range(depth):
            lows.insert(0, np.minimum(lows[0][::2], lows[0][1::2]))
            highs.insert(0, np.maximum(highs[0][::2], highs[0][1::2]))
        node = np.arange(2 * len(slot) - 1)
        boxes = (
            np.ascontiguousarray(np.concatenate(corners)) for corners in (lows, highs)
        )
        self.tree = BoxTree(
            np.maximum(-1, node + 1 - len(slot)), 2 * node[:, None] + [1, 2], *boxes
        )

    def nearest(self, places: pa.Table) -> tuple[pa.ListArray, np.ndarray]:
        """Return each place's (distance, fields) list and k-th distance (inf if fewer than k)."""
        points = self.search.coordinates(places, "_at")
        at = (
            places["_at"].fill_null(0).to_numpy()
            if self.search.ranged
            else np.zeros(len(places))
        )
        indices = np.full((len(places), self.search.k), -1)
        distances = np.full(indices.shape, np.inf)
        pending = np.flatnonzero(
            np.isfinite(points).all(axis=1) & (self.tree is not None)
        )
        if self.search.tolerance and not self.search.ranged:
            for cell_size in SHARED_CELL_SIZES:
                pending = self._share_searches(
                    points, pending, cell_size, indices, distances
                )
        indices[pending], distances[pending] = self._search_all(
            points[pending], at[pending]
        )

        found = indices >= 0
        values = [pa.array(distances[found].astype(np.int64))]
        values += [field.take(indices[found]) for field in self.fields]
        entries = pa.StructArray.from_arrays(
            values, ["distance_m", *self.search.fields]
        )
        return list_array(found.sum(axis=1), entries), distances[:, -1]

    @cached_property
    def _wider(self) -> TargetIndex:
        """An exact index over the same targets with a larger k, used to fetch shared candidates."""
        config = replace(
            self.search, k=SHARED_CANDIDATES * self.search.k, tolerance=None
        )
        return TargetIndex(config, self._table)

    def _share_searches(
        self,
        points: np.ndarray,
        pending: np.ndarray,
        side: float,
        indices: np.ndarray,
        distances: np.ndarray,
    ) -> np.ndarray:
        """Run one shared search per dense grid cell and return the unresolved query indices.

        Each query ranks the candidates found for the centroid of its cell's queries. By the
        triangle inequality, no other target is closer than the centroid's distance to its last
        candidate minus its distance to the query. If the result is within tolerance of that lower
        bound, the query's rows in ``indices`` and ``distances`` (updated in place) are final.
        """
        config, (rtol, atol) = self.search, self.search.tolerance
        grid_coords = np.floor(points[pending] / side).astype(np.int64)
        cell_key = grid_coords @ (2**21 + 1) ** np.arange(grid_coords.shape[1])
        _, cell, counts = np.unique(cell_key, return_inverse=True, return_counts=True)
        dense = counts >= MIN_QUERIES_TO_SHARE
        shared = np.flatnonzero(dense[cell])
        query, cell = pending[shared], (np.cumsum(dense) - 1)[cell[shared]]
        centroids = (
            np.stack([np.bincount(cell, axis) for axis in points[query].T])
            / counts[dense]
        )
        candidates, candidate_dist = self._wider._search_all(
            centroids.T, np.zeros(dense.sum())
        )

        dist_sq = np.where(candidates < 0, np.inf, 0.0)[cell]
        for name, axis in zip(config.axes, points[query].T):
            dist_sq += np.square(
                self._table[name].to_numpy()[candidates][cell] - axis[:, None]
            )
        top_k = np.argsort(dist_sq)[:, : config.k]
        target = candidates[cell[:, None], top_k]
        dist_sq = np.take_along_axis(dist_sq, top_k, 1)
        dist = np.where(
            target < 0, np.inf, np.floor(config.distance(np.sqrt(dist_sq)) + 0.5)
        )
        order = np.lexsort((target, dist))
        indices[query], distances[query] = (
            np.take_along_axis(x, order, 1) for x in (target, dist)
        )

        centroid_dist = config.distance(
            np.linalg.norm(points[query] - centroids.T[cell], axis=1)
        )
        lower_bound = candidate_dist[cell, -1] - centroid_dist - TIE_MARGIN
        return np.delete(
            pending, shared[distances[query, -1] <= (1 + rtol) * lower_bound + atol]
        )

    def _search_all(
        self, points: np.ndarray, at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.empty((len(points), self.search.k), int)
        distances = np.empty(indices.shape)
        for start in range(0, len(points), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            indices[batch], distances[batch] = self._search(points[batch], at[batch])
        return indices, distances

    def _search(
        self, points: np.ndarray, at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search within the bound from the best leaf so far, growing the radius while unbounded."""
        config, k = self.search, self.search.k
        indices = np.full((len(points), k), -1)
        distances = np.full((len(points), k), np.inf)
        all_queries = np.arange(len(points))
        best_leaf = np.zeros(len(points), int)
        bound, radius = np.full((2, len(points)), np.inf)

        def probe(batch: np.ndarray, query: np.ndarray, node: np.ndarray) -> np.ndarray:
            query = batch[query]
            leaf = self.tree.near_leaf(points[query], node)
            dist_sq = np.sort(self._squared_chords(points[query], at[query], leaf))
            kth_chord = np.sqrt(dist_sq[:, k - 1 : k].min(axis=1, initial=np.inf))
            np.minimum.at(bound, query, kth_chord)
            is_best = kth_chord == bound[query]
            best_leaf[query[is_best]] = leaf[is_best]
            new_radius = config.worth_looking(
                np.floor(config.distance(bound[query]) + 0.5)
            )
            radius[query] = np.minimum(radius[query], new_radius)
            return radius[batch]

        probe(all_queries, all_queries, np.zeros_like(all_queries))
        radius[bound == np.inf] = INITIAL_SEARCH_RADIUS
        pending = [all_queries]
        while pending:
            batch = pending.pop()
            query, leaf = self.tree.in_reach(
                points[batch], radius[batch], partial(probe, batch)
            )
            if len(leaf) > MAX_LEAF_VISITS and len(batch) > 1:
                pending += np.array_split(
                    batch, min(len(batch), 2 * len(leaf) // MAX_LEAF_VISITS)
                )
                continue
            new = leaf != best_leaf[batch[query]]
            query, leaf = np.append(batch, batch[query[new]]), np.append(
                best_leaf[batch], leaf[new]
            )
            dist_sq = self._squared_chords(points[query], at[query], leaf)
            visit, member = np.nonzero(
                dist_sq < np.square(bound[query] + TIE_MARGIN)[:, None]
            )
            query, target = query[visit], self.members[leaf[visit], member]
            dist = np.floor(config.distance(np.sqrt(dist_sq[visit, member])) + 0.5)
            order = np.lexsort((target.astype(np.int32), dist, query.astype(np.int16)))
            rank = rank_in_run(query[order])
            top_k, rank = order[rank < k], rank[rank < k]
            indices[query[top_k], rank], distances[query[top_k], rank] = (
                target[top_k],
                dist[top_k],
            )

            required_radius = config.worth_looking(distances[batch, -1])
            unresolved = batch[required_radius > radius[batch]]
            radius[batch] = np.minimum(required_radius, 8 * radius[batch])
            pending += [unresolved] if len(unresolved) else []
        return indices, distances

    def _squared_chords(
        self, points: np.ndarray, at: np.ndarray, leaf: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from each point to its leaf's targets (inf if ineligible)."""
        dist_sq = np.zeros((len(leaf), self.members.shape[1]))
        for axis in range(len(self.search.axes)):
            dist_sq += np.square(
                self.columns[axis].take(leaf, 0) - points[:, axis, None]
            )
        if self.search.ranged:
            first, last = (column.take(leaf, 0) for column in self.columns[-2:])
            dist_sq[(at[:, None] < first) | (at[:, None] > last)] = np.inf
        return dist_sq
