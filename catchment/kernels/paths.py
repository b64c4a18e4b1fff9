"""Fastest-path search in one bounded graph: a tile's roads or a region's shortcuts.

A label is a numeric row holding the ``time_s`` and ``length_m`` between ``node`` and ``dest``,
with ``via`` as the next road node. Labels are ranked by time, then length, then ``via``, lowest
first. Every label represents a real route, so stale labels do not affect correctness.
"""

from __future__ import annotations

import numpy as np

from catchment.kernels.arrays import expand_ranges, rank_in_run, run_starts

LABEL_FIELDS = ("node", "dest", "time_s", "length_m", "via")
NODE, DEST, TIME, LENGTH, VIA, _IS_NEWS = range(len(LABEL_FIELDS) + 1)
NO_LABELS = np.empty((0, len(LABEL_FIELDS)), np.int64)
UNLIMITED = np.iinfo(np.int64).max
# Number of (node, destination) costs held in memory per batch.
COSTS_AT_ONCE = 1 << 18
_EDGE_BATCH_SIZE = 1 << 18


class Graph:
    """A directed graph in CSR form, with edge endpoints as indices into the sorted ``nodes``.

    Labels propagate from tail to head: against the direction of travel, or along it if
    ``outbound``. Shortcut edges, which represent a whole route, have an explicit ``via``.
    """

    def __init__(
        self, nodes, src, dst, time_s, length_m, via=None, outbound: bool = False
    ):
        tail, head = (src, dst) if outbound else (dst, src)
        order = np.argsort(tail, kind="stable")
        self.nodes = nodes
        self.tail = tail[order]
        self.head = head[order].astype(np.intp)
        self.time = time_s[order]
        self.length = length_m[order]
        self.via = nodes[self.tail] if via is None else via[order]
        self.first_edge = np.searchsorted(self.tail, np.arange(len(nodes) + 1))
        # Bucket width: labels within this time of each other are propagated together.
        self.band = int(np.median(time_s)) if len(time_s) else 0

    def edges_from(self, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return expand_ranges(self.first_edge[node], self.first_edge[node + 1])


def spread(
    graph: Graph,
    offers: np.ndarray,
    wanted: np.ndarray,
    k: int | None,
    limit_s: int | None,
    known: np.ndarray = NO_LABELS,
) -> np.ndarray:
    """Propagate candidate labels to convergence and return new labels for the ``wanted`` nodes.

    ``offers`` holds the candidates; ``known`` labels have already been propagated. Each node keeps
    its ``k`` fastest destinations, or all of them if ``k`` is unset. In the latter case, a label
    exceeding ``limit_s`` may be kept but is not propagated.
    """
    rows = np.concatenate([known, offers])
    dests, rows[:, DEST] = np.unique(rows[:, DEST], return_inverse=True)
    rows[:, NODE] = np.searchsorted(graph.nodes, rows[:, NODE])
    known, offers = rows[: len(known)], rows[len(known) :]
    if k:
        rows = _compute_nearest_labels(graph, known, offers, k, len(dests))
        rows = rows[wanted[rows[:, NODE]]]
    else:
        limit = UNLIMITED if limit_s is None else limit_s
        rows = _compute_all_labels(graph, known, offers, wanted, limit, len(dests))
    rows[:, NODE], rows[:, DEST] = graph.nodes[rows[:, NODE]], dests[rows[:, DEST]]
    return rows


def shortcuts(graph: Graph, border: np.ndarray) -> np.ndarray:
    """Return labels for border node pairs with a fastest route through no other border node.

    Lengths are doubled so the lowest bit can flag routes through an intermediate border node.
    Flagged routes lose ties and are dropped if they win, as they decompose into shorter shortcuts.
    """
    dests = np.flatnonzero(border)
    graph = Graph(graph.nodes, graph.head, graph.tail, graph.time, 2 * graph.length)
    seeds = np.zeros((len(dests), len(LABEL_FIELDS)), np.int64)
    seeds[:, NODE], seeds[:, DEST] = dests, np.arange(len(dests))
    dest, edge = graph.edges_from(dests)
    last_hops = (
        graph.head[edge],
        dest,
        graph.time[edge],
        graph.length[edge],
        graph.via[edge],
    )
    rows = _compute_all_labels(
        graph,
        seeds,
        np.column_stack(last_hops),
        border,
        UNLIMITED,
        len(dests),
        marking=border,
    )
    rows = rows[rows[:, LENGTH] % 2 == 0]
    rows[:, LENGTH] //= 2
    rows[:, NODE], rows[:, DEST] = (
        graph.nodes[rows[:, NODE]],
        graph.nodes[dests[rows[:, DEST]]],
    )
    return rows


class _CostTable:
    """Dense table of the best labels, with one cell per (destination, node) pair."""

    def __init__(self, cells: int):
        self.time, self.length, self.via = self.fields = np.full((3, cells), UNLIMITED)
        self._stamp = np.empty(cells, np.intp)

    def offer(self, cell, time, length, via) -> np.ndarray:
        """Keep the best label for each cell and return the cells whose time or length improved."""
        old_time = self.time.take(cell)
        improved = cell[
            (time < old_time) | (time == old_time) & (length < self.length.take(cell))
        ]
        self.length[cell[time < old_time]] = self.via[improved] = UNLIMITED
        candidates = np.arange(len(cell))
        for best, incoming in zip(self.fields, (time, length, via)):
            indices = cell.take(candidates)
            values = incoming.take(candidates)
            np.minimum.at(best, indices, values)
            candidates = candidates[values == best.take(indices)]
        return improved

    def each_once(self, cell: np.ndarray) -> np.ndarray:
        self._stamp[cell] = np.arange(len(cell))
        return cell[self._stamp.take(cell) == np.arange(len(cell))]


def _compute_all_labels(
    graph: Graph,
    known: np.ndarray,
    offers: np.ndarray,
    wanted: np.ndarray,
    limit: int,
    dest_count: int,
    marking: np.ndarray | None = None,
) -> np.ndarray:
    size, parts = len(graph.nodes), [NO_LABELS]
    batch_size = max(1, COSTS_AT_ONCE // max(1, size))
    for start in range(0, dest_count, batch_size):
        count = min(batch_size, dest_count - start)
        old, new = (
            x[x[:, DEST] // batch_size * batch_size == start].T for x in (known, offers)
        )
        old_cell, new_cell = (
            (rows[DEST] - start) * size + rows[NODE] for rows in (old, new)
        )
        costs = _CostTable(count * size)
        costs.offer(old_cell, *old[TIME:])
        _relax(graph, costs, costs.offer(new_cell, *new[TIME:]), limit, marking)

        is_updated = (costs.time < UNLIMITED) & np.tile(wanted, count)
        is_updated[old_cell[(costs.fields[:, old_cell] == old[TIME:]).all(axis=0)]] = (
            False
        )
        cell = np.flatnonzero(is_updated)
        parts.append(
            np.column_stack([cell % size, start + cell // size, *costs.fields[:, cell]])
        )
    return np.concatenate(parts)


def _relax(
    graph: Graph,
    costs: _CostTable,
    pending: np.ndarray,
    limit: int,
    marking: np.ndarray | None,
) -> None:
    """Relax the outgoing edges of improved cells, in buckets of increasing travel time."""
    node_count = len(graph.nodes)
    batch_size = max(1, _EDGE_BATCH_SIZE * node_count // max(1, len(graph.head)))
    while len(pending := costs.each_once(pending[costs.time.take(pending) <= limit])):
        times = costs.time.take(pending)
        bucket = np.flatnonzero(times <= times.min() + graph.band)[:batch_size]
        cell = pending.take(bucket)
        node = pending.take(bucket) % node_count
        label, edge = graph.edges_from(node)
        target = (cell - node).take(label) + graph.head.take(edge)
        time = times.take(bucket).take(label) + graph.time.take(edge)
        viable = np.flatnonzero(time <= costs.time.take(target))
        label = label.take(viable)
        edge = edge.take(viable)
        length = costs.length.take(cell) | (
            0 if marking is None else marking.take(node)
        )
        length = length.take(label) + graph.length.take(edge)
        improved = costs.offer(
            target.take(viable), time.take(viable), length, graph.via.take(edge)
        )
        pending = np.concatenate([np.delete(pending, bucket), improved])


class _BestLabels:
    """Sparse store of the best label so far for each (node, destination) pair."""

    def __init__(self, rows: np.ndarray, dest_count: int):
        self._rows, self._dest_count = rows, dest_count
        keys = rows[:, NODE] * dest_count + rows[:, DEST]
        self._slots = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[self._slots], UNLIMITED)

    def offer(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Upsert labels sorted by node and destination; return the inserted and improved labels."""
        key = batch[:, NODE] * self._dest_count + batch[:, DEST]
        position = np.searchsorted(self._keys, key)
        is_new = self._keys[position] != key
        matched = batch[~is_new]
        slot = self._slots[position[~is_new]]
        is_improved = _precedes(matched, self._rows[slot])
        self._rows[slot[is_improved]] = matched[is_improved]

        old_size = len(self._slots)
        new_size = len(self._slots) + is_new.sum()
        if new_size > len(self._rows):
            self._rows = np.pad(self._rows, ((0, new_size), (0, 0)))
        self._rows[old_size:new_size] = batch[is_new]
        if new_size > old_size:
            self._keys = np.insert(self._keys, position[is_new], key[is_new])
            self._slots = np.insert(
                self._slots, position[is_new], np.arange(old_size, new_size)
            )
        return batch[is_new], matched[is_improved]

    def in_order(self) -> np.ndarray:
        return self._rows.take(self._slots, 0)


def _compute_nearest_labels(
    graph: Graph, known: np.ndarray, offers: np.ndarray, k: int, dest_count: int
) -> np.ndarray:
    """Relax edges like ``_relax``, but store only labels that could be in a node's top k."""
    # Labels slower than a node's cutoff cannot be in its top k.
    cutoff = np.full(len(graph.nodes), UNLIMITED)

    def tighten_cutoffs(
        labels: np.ndarray, count: np.ndarray, max_time: np.ndarray
    ) -> None:
        node = labels[:, NODE]
        np.add.at(count, node, 1)
        np.maximum.at(max_time, node, labels[:, TIME])
        full_nodes = node[count[node] >= k]
        cutoff[full_nodes] = np.minimum(cutoff[full_nodes], max_time[full_nodes])

    settled, pending = np.insert(known, _IS_NEWS, 0, axis=1), np.insert(
        offers, _IS_NEWS, 1, axis=1
    )
    settled, pending = (
        _fastest_per_node(_best_per_destination(rows, dest_count), k)
        for rows in (settled, pending)
    )
    for rows in (settled, pending):
        tighten_cutoffs(rows, *np.zeros((2, len(cutoff)), np.int64))
    best = _BestLabels(settled, dest_count)
    node_stats = np.zeros((2, len(cutoff)), np.int64)

    while len(pending):
        in_bucket = pending[:, TIME] <= pending[:, TIME].min() + graph.band
        batch, pending = pending[in_bucket], pending[~in_bucket]
        batch = _best_per_destination(
            batch[batch[:, TIME] <= cutoff[batch[:, NODE]]], dest_count
        )
        inserted, improved = best.offer(_fastest_per_node(batch, k))
        tighten_cutoffs(inserted, *node_stats)

        batch = np.concatenate([inserted, improved])
        label, edge = graph.edges_from(batch[:, NODE])
        viable = batch[label, TIME] + graph.time[edge] <= cutoff[graph.head[edge]]
        candidates = batch.take(label[viable], 0)
        edge = edge[viable]
        candidates[:, NODE], candidates[:, VIA] = graph.head[edge], graph.via[edge]
        candidates[:, TIME] += graph.time[edge]
        candidates[:, LENGTH] += graph.length[edge]
        pending = np.concatenate([pending, candidates])
    top_k = _fastest_per_node(best.in_order(), k)
    return top_k[top_k[:, _IS_NEWS] == 1, :_IS_NEWS]


def _best_per_destination(rows: np.ndarray, dest_count: int) -> np.ndarray:
    key = rows[:, NODE] * dest_count + rows[:, DEST]
    order = np.lexsort((rows[:, VIA], rows[:, LENGTH], rows[:, TIME], key))
    return rows[order[run_starts(key[order])]]


def _fastest_per_node(rows: np.ndarray, k: int) -> np.ndarray:
    """Keep each node's k fastest rows, preserving the required (node, destination) sort order."""
    over_limit = np.flatnonzero(np.bincount(rows[:, NODE])[rows[:, NODE]] > k)
    by_time = over_limit[np.lexsort((rows[over_limit, TIME], rows[over_limit, NODE]))]
    return np.delete(rows, by_time[rank_in_run(rows[over_limit, NODE]) >= k], axis=0)


def _precedes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    is_less = a[:, VIA] < b[:, VIA]
    for field in (LENGTH, TIME):
        is_less = np.where(
            a[:, field] == b[:, field], is_less, a[:, field] < b[:, field]
        )
    return is_less
