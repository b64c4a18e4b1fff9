"""Shortest-path search steps, each running on a single tile or a single region of tiles.

A tile's edges and shortcuts are packed into one row of arrays, and labels into a few such rows,
called messages (``mail``). Spark shuffles these much faster than one row per record. A message
with a ``tile`` is input to that tile, and is already known to its ``region`` if that is set. A
message without a tile holds candidate labels for its region, and its ``door`` column identifies
the tile that has not received them yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catchment.kernels.arrays import (
    expand_ranges,
    list_array,
    matrix,
    rank_in_run,
    run_starts,
)
from catchment.kernels.paths import (
    DEST,
    LABEL_FIELDS,
    NO_LABELS,
    NODE,
    TIME,
    VIA,
    Graph,
    shortcuts,
    spread,
)

LABELS_PER_ROW = 16_384


@dataclass(frozen=True)
class RoutingConfig:
    """Search settings: keep each node's ``k`` fastest destinations, or all within any ``limit_s``.

    Routes lead to the destinations, or away from them if ``outbound``. If ``horizon_s`` is set,
    propagation between tiles stops at that travel time, so slower routes may be inexact.
    """

    k: int | None = None
    limit_s: int | None = None
    outbound: bool = False
    horizon_s: int | None = None


def pack_tile(key: tuple, parts: pa.Table, own_nodes: pa.Table) -> pa.Table:
    """Pack a tile's ``roads`` and its part of the ``overlay`` graph into a single row.

    ``parts`` holds the tile's edges, plus a row for each node shared with a ``peer`` tile. Road
    endpoints are indices into ``nodes``, while shortcut endpoints are node ids.
    """
    peer_rows = parts.filter(parts["peer"].is_valid())
    edges = parts.filter(parts["peer"].is_null())
    shared = peer_rows["src"].to_numpy()
    owned = own_nodes["node_id"].to_numpy()
    endpoints = matrix(edges, ("src", "dst"))
    nodes = np.unique(np.concatenate([*endpoints, owned]))
    src, dst = np.searchsorted(nodes, endpoints).astype(np.int32)
    lon, lat = coords = np.zeros((2, len(nodes)))
    coords[:, np.searchsorted(nodes, owned)] = matrix(own_nodes, ("lon", "lat"))
    roads = dict(nodes=nodes, src=src, dst=dst)
    roads |= {cost: edges[cost].to_numpy() for cost in ("time_s", "length_m")}
    is_owned = np.isin(nodes, owned)
    is_border = np.isin(nodes, shared)

    overlay = dict(
        zip(
            ("src", "dst", *LABEL_FIELDS[TIME:]), shortcuts(Graph(**roads), is_border).T
        )
    )
    return pa.table(
        {
            "tile": pa.repeat(key[0], 1),
            "roads": _pack_arrays(
                roads | dict(lon=lon, lat=lat, home=is_owned, border=is_border)
            ),
            "overlay": _pack_arrays(
                overlay | dict(shared=shared, peer=peer_rows["peer"].to_numpy())
            ),
        }
    )


def _pack_arrays(arrays: dict[str, np.ndarray]) -> pa.StructArray:
    lists = [list_array([len(values)], pa.array(values)) for values in arrays.values()]
    return pa.StructArray.from_arrays(lists, list(arrays))


class GraphPartition:
    """A tile or region whose arrays are unpacked into attributes once and reused across lanes."""

    def __init__(self, packed: pa.Table):
        self._packed, self._graphs = packed, {}
        self.region = packed["region"][0].as_py()
        for field in packed.schema:
            if pa.types.is_list(field.type) and pa.types.is_primitive(
                field.type.value_type
            ):
                setattr(
                    self, field.name, pc.list_flatten(packed[field.name]).to_numpy()
                )

    def graph(self, outbound: bool) -> Graph:
        if outbound not in self._graphs:
            self._graphs[outbound] = Graph(*self._nodes_and_edges(), outbound=outbound)
        return self._graphs[outbound]

    def _nodes_and_edges(self) -> tuple[np.ndarray, ...]:
        raise NotImplementedError


class Tile(GraphPartition):
    """The road graph of a single tile."""

    @property
    def number(self) -> int:
        return self._packed["tile"][0].as_py()

    @cached_property
    def facts(self) -> pa.Table:
        return _entries(self._packed, "facts")

    def _nodes_and_edges(self) -> tuple[np.ndarray, ...]:
        return self.nodes, self.src, self.dst, self.time_s, self.length_m


class Region(GraphPartition):
    """The overlay graph of shortcuts for some or all of a region's tiles."""

    @cached_property
    def outsiders(self) -> np.ndarray:
        """Sorted (border node, tile) pairs for the peer tiles outside this partition."""
        is_external = ~np.isin(self.peer, self._packed["tile"].to_numpy())
        return np.unique([self.shared[is_external], self.peer[is_external]], axis=1)

    @cached_property
    def holders(self) -> np.ndarray:
        """Sorted (border node, tile) pairs for the tiles in this partition."""
        tiles = self._packed["tile"].take(
            pc.list_parent_indices(self._packed["shared"])
        )
        return np.unique([self.shared, tiles.to_numpy()], axis=1)

    def _nodes_and_edges(self) -> tuple[np.ndarray, ...]:
        nodes = np.unique(self.shared)
        endpoints = np.searchsorted(nodes, [self.src, self.dst])
        return nodes, *endpoints, self.time_s, self.length_m, self.via


Step = Callable[[GraphPartition, pa.Table], pa.Table]
Digest = Callable[[pa.Table, pa.Table], pa.Table]


def hold_meetings(
    batches: Iterable[pa.RecordBatch], by: str, step: Step
) -> Iterator[pa.RecordBatch]:
    """Apply ``step`` to each lane's messages and the graph partition they are addressed to.

    Rows must be sorted by tile or region, ``copy`` and ``lane``. Each copy's ``graph`` rows have
    a null lane, so they sort before its messages.
    """
    for (*_, lane), group in groupby(
        _split_batches_by_key(batches, (by, "copy", "lane")), itemgetter(0)
    ):
        rows = pa.Table.from_batches([batch for _, batch in group])
        if lane < 0:
            partition = (Tile if by == "tile" else Region)(
                pa.Table.from_struct_array(rows["graph"])
            )
        else:
            yield from step(partition, rows.drop_columns("graph")).to_batches()


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_cols: tuple[str, ...]
) -> Iterator[tuple]:
    """Split batches where the key changes and yield (key, slice) pairs. Null keys become -1."""
    for batch in batches:
        keys = np.stack([batch[name].fill_null(-1).to_numpy() for name in key_cols])
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(*keys)).tolist(), len(batch)]
        ):
            yield keys[:, start].tolist(), batch[start:stop]


def _labels(mail: pa.Table) -> np.ndarray:
    return np.column_stack(
        [pc.list_flatten(mail[name]).to_numpy() for name in LABEL_FIELDS]
    )


def _pack_messages(
    rows: np.ndarray, lane: pa.Scalar, region=None, tile=None, door=None
) -> pa.Table:
    """Pack labels into messages for a tile, a region or both, each given as a scalar or per label."""
    address = np.broadcast_to(
        next(ids for ids in (tile, door, region) if ids is not None), len(rows)
    )
    order = np.argsort(address, kind="stable")
    starts = np.flatnonzero(rank_in_run(address[order]) % LABELS_PER_ROW == 0)
    lengths = np.diff(starts, append=len(rows))
    columns = {}
    for name, ids in (
        ("tile", tile),
        ("region", region),
        ("lane", lane.as_py()),
        ("door", door),
    ):
        columns[name] = pa.array(
            np.broadcast_to(ids, len(rows))[order[starts]], pa.int32()
        )
    for name, values in zip(LABEL_FIELDS, rows.T):
        columns[name] = list_array(lengths, pa.array(values[order]))
    return pa.table(columns)


def _filter_by_time_limit(rows: np.ndarray, limit_s: int | None) -> np.ndarray:
    return rows if limit_s is None else rows[rows[:, TIME] <= limit_s]


def _search_roads(
    roads: Tile, seeds: np.ndarray, target_mask: np.ndarray, rule: RoutingConfig
) -> np.ndarray:
    if not len(seeds) or not target_mask.any():
        return NO_LABELS
    graph = roads.graph(rule.outbound)
    return _filter_by_time_limit(
        spread(graph, seeds, target_mask, rule.k, rule.limit_s), rule.limit_s
    )


def climb_to_border(roads: Tile, mail: pa.Table, rule: RoutingConfig) -> pa.Table:
    """Propagate a tile's seed labels to its border as region candidates, and re-emit the seeds."""
    seeds, lane = _labels(mail), mail["lane"][0]
    candidates = _search_roads(roads, seeds, roads.border, rule)
    seed_messages = _pack_messages(seeds, lane, tile=roads.number)
    return pa.concat_tables(
        [seed_messages, _pack_messages(candidates, lane, roads.region)]
    ).combine_chunks()


def cross_region(
    overlay: Region, mail: pa.Table, rule: RoutingConfig, region_tiles: int
) -> pa.Table:
    """Propagate candidate labels over a region's shortcuts.

    Each updated label is sent to every tile and region that contains its node.
    """
    graph = overlay.graph(rule.outbound)
    lane = mail["lane"][0]
    region = overlay.region
    incoming, stored = (
        mail.filter(predicate(mail["tile"])) for predicate in (pc.is_null, pc.is_valid)
    )
    known, unsynced = (
        _split_synced_labels(overlay, stored)
        if rule.k
        else (_labels(stored), NO_LABELS)
    )
    candidates = np.concatenate([_labels(incoming), unsynced])
    limit_s = rule.horizon_s or rule.limit_s
    updates = spread(
        graph, candidates, np.ones(len(graph.nodes), bool), rule.k, limit_s, known
    )

    def replicate_to_tiles(
        rows: np.ndarray, nodes: np.ndarray, tiles: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        bounds = (
            np.searchsorted(nodes, rows[:, NODE], side) for side in ("left", "right")
        )
        label_idx, tile_idx = expand_ranges(*bounds)
        return rows[label_idx], tiles[tile_idx]

    local, tile = replicate_to_tiles(
        _filter_by_time_limit(updates, rule.limit_s), *overlay.holders
    )
    remote, door = replicate_to_tiles(
        _filter_by_time_limit(updates, limit_s), *overlay.outsiders
    )
    messages = [
        _pack_messages(local, lane, region, tile),
        _pack_messages(remote, lane, door // region_tiles, door=door),
    ]
    return pa.concat_tables(messages).combine_chunks()


def _split_synced_labels(
    overlay: Region, stored: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Split labels into those propagated by every local tile containing their node, and the rest."""
    tile = np.repeat(
        stored["tile"].to_numpy(), pc.list_value_length(stored["node"]).to_numpy()
    )
    rows = np.column_stack([_labels(stored), tile])
    rows = rows[np.lexsort(rows.T[::-1])]
    rows = rows[run_starts(*rows.T), :-1]
    group_starts = np.flatnonzero(run_starts(*rows.T))
    labels = rows[group_starts]
    replica_counts = np.diff(group_starts, append=len(rows))
    nodes = overlay.holders[0]
    start, stop = (
        np.searchsorted(nodes, labels[:, NODE], side) for side in ("left", "right")
    )
    return labels[replica_counts == stop - start], labels[replica_counts < stop - start]


def _parse_messages(mail: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Return the labels and the ``asked`` queries, each a ``start`` node and optional ``goal``."""
    return _labels(mail), _entries(mail, "asked")


def _entries(packed: pa.Table, name: str) -> pa.Table:
    return pa.Table.from_struct_array(pc.list_flatten(packed[name]).combine_chunks())


def fill_tile(roads: Tile, mail: pa.Table, rule: RoutingConfig) -> pa.Table:
    """Propagate border labels to the nodes a tile owns, and return one row per label."""
    return pa.table(
        list(_search_roads(roads, _labels(mail), roads.home, rule).T), LABEL_FIELDS
    )


def reach_in_tile(roads: Tile, mail: pa.Table, rule: RoutingConfig) -> pa.Table:
    """Return the reachable nodes a tile owns, using one multi-source search for all destinations."""
    seeds = _labels(mail)
    seeds[:, DEST] = 0
    return pa.table({"node": _search_roads(roads, seeds, roads.home, rule)[:, NODE]})


def digest_in_tile(
    roads: Tile, mail: pa.Table, rule: RoutingConfig, digest: Digest
) -> pa.Table:
    """Apply ``digest`` to the labels and ``facts`` of the nodes a tile owns."""
    return digest(fill_tile(roads, mail, rule), roads.facts)


def answer_in_tile(roads: Tile, mail: pa.Table, rule: RoutingConfig) -> pa.Table:
    """Like ``fill_tile``, but return only the labels that match the queries in ``mail``."""
    seeds, queries = _parse_messages(mail)
    has_goals = len(queries) > queries["goal"].null_count
    if has_goals:
        seeds = seeds[np.isin(seeds[:, DEST], queries["goal"].to_numpy())]
    rows = _search_roads(
        roads, seeds, np.isin(roads.nodes, queries["start"].to_numpy()), rule
    )
    labels = pa.table(list(rows.T), LABEL_FIELDS)
    if has_goals:
        pairs = queries.rename_columns(["node", "dest"])
        return labels.join(
            pairs, pairs.column_names, join_type="left semi", use_threads=False
        )
    return labels


def trace_in_tile(roads: Tile, mail: pa.Table, rule: RoutingConfig) -> pa.Table:
    """Label a tile's nodes and reconstruct the route legs from each start and entry node.

    An ``entry`` is a node where a route may arrive from another tile. Each leg follows ``via``
    until it reaches the destination or leaves the tile, and lists the nodes visited. ``onward``
    is the first node in the next tile, or null.
    """
    seeds, queries = _parse_messages(mail)
    rows = _search_roads(roads, seeds, roads.home, rule)
    rows = rows[np.lexsort((rows[:, DEST], rows[:, NODE]))]
    node, via = np.searchsorted(roads.nodes, rows[:, [NODE, VIA]].T)
    dests, dest = np.unique(rows[:, DEST], return_inverse=True)
    next_row = np.searchsorted(node * len(dests) + dest, via * len(dests) + dest)
    arrived = rows[:, VIA] == rows[:, NODE]
    next_row[arrived | ~np.isin(rows[:, VIA], roads.nodes[roads.home])] = -1

    is_start = np.isin(rows[:, NODE], queries["start"].to_numpy())
    is_entry = roads.border.copy()
    is_entry[roads.dst[~roads.home[roads.src]]] = True
    starts = np.flatnonzero(is_start | is_entry[node])
    starts = starts[np.lexsort((rows[starts, TIME], node[starts]))]
    leg = np.arange(len(starts))
    current = starts
    ends = starts.copy()
    visited = [np.empty((2, 0), int)]
    while len(leg):
        visited.append(np.stack([leg, node[current]]))
        ends[leg] = current
        has_next = next_row[current] >= 0
        leg = leg[has_next]
        current = next_row[current[has_next]]
    leg, node_idx = np.concatenate(visited, axis=1)
    path_idx = node_idx[np.argsort(leg, kind="stable")]
    lengths = np.bincount(leg, minlength=len(starts))
    node_attrs = {"node_path": roads.nodes, "lon": roads.lon, "lat": roads.lat}
    return pa.table(
        {
            **dict(zip(LABEL_FIELDS[:VIA], rows[starts].T)),
            "dest_rank": rank_in_run(node[starts]).astype(np.int32) + 1,
            "start": is_start[starts],
            "entry": is_entry[node[starts]],
            **{
                name: list_array(lengths, pa.array(values[path_idx]))
                for name, values in node_attrs.items()
            },
            "onward": pa.array(rows[ends, VIA], mask=arrived[ends]),
        }
    )


def local_roots(links: pa.Table, salt: int) -> pa.Table:
    """Map each node in a batch of links to the lowest-priority node of its connected component.

    Priorities are hashes salted with ``salt``, so no particular node numbering can make the
    components merge slowly.
    """
    nodes, endpoints = np.unique(matrix(links, ("a", "b")), return_inverse=True)
    priority = nodes.astype(np.uint64) + np.uint64(salt)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        priority = (priority ^ (priority >> np.uint64(30))) * np.uint64(multiplier)
    priority = priority.view(np.int64)
    by_priority = np.argsort(priority)
    nodes = nodes[by_priority]
    priority = priority[by_priority]
    a, b = np.argsort(by_priority)[endpoints.reshape(2, -1)]

    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return pa.table({"node": nodes, "root": nodes[root], "priority": priority[root]})
