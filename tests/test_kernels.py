"""The in-task routines on generated input, without Spark."""

from __future__ import annotations

import subprocess
import sys
from functools import partial
from itertools import pairwise, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from catchment.kernels import corners, neighbours, paths
from catchment.kernels.outlines import assemble_polygon
from catchment.kernels.roads import local_roots
from tests import brute
from tests.support import box, vertices

thorough_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
small = st.integers(0, 7)
lattice_points = st.tuples(small, small)


def arrow(names, rows) -> pa.Table:
    return pa.table(dict(zip(names, map(list, zip(*rows)))))


def test_kernels_run_where_the_package_is_not_installed(tmp_path):
    task = cloudpickle.dumps(partial(local_roots, arrow("ab", [(1, 2)]), salt=0))
    program = "import pickle, sys; pickle.load(sys.stdin.buffer)(); assert 'catchment' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", program], input=task, cwd=tmp_path, check=True
    )


@thorough_settings
@given(st.integers(0, 10**6), st.integers(1, 5), st.sampled_from([None, (0.2, 3)]))
def test_pruning_loses_no_neighbour(seed, k, tolerance):
    random = np.random.default_rng(seed)
    places, targets = random.normal(size=(2, 60, 2)) * 10.0 ** random.integers(
        -1, 4, (2, 60, 1)
    )
    search = neighbours.SearchConfig(k, ("x", "y"), ("id",), None, False, tolerance)
    with patch.multiple(
        neighbours, LEAF_POINTS=2, CROWDED_NODES=2, MAX_LEAF_VISITS=100
    ):
        index = neighbours.TargetIndex(
            search, arrow("xy", targets).append_column("id", [np.arange(60)])
        )
        found = index.nearest(arrow("xy", places))[0].to_pylist()
    for place, entries in zip(places, found):
        distances = np.floor(np.hypot(*(targets - place).T) + 0.5).tolist()
        exact, got = sorted(zip(distances, range(60)))[:k], [
            tuple(e.values()) for e in entries
        ]
        assert tolerance or got == exact
        assert all(
            distances[n] == d <= 1.2 * best + 3
            for (d, n), (best, _) in zip(got, exact, strict=True)
        )


edge_lists = st.lists(
    st.tuples(small, small, st.integers(1, 4), st.integers(1, 2)),
    min_size=1,
    max_size=40,
)
EIGHT_NODES = [(node, node, 0) for node in range(8)]


def compute_labels(
    graph: paths.Graph, store_nodes, k: int | None, wanted: np.ndarray
) -> list[tuple]:
    seeds = np.array(
        [(node, dest, 0, 0, node) for dest, node in enumerate(store_nodes)]
    )
    with patch.object(paths, "COSTS_AT_ONCE", 20):
        return sorted(map(tuple, paths.spread(graph, seeds, wanted, k, None).tolist()))


@thorough_settings
@given(
    edge_lists,
    st.lists(small, min_size=1, max_size=6),
    st.sampled_from([1, 2, 3, None]),
)
def test_labels_equal_dijkstra(edges, store_nodes, k):
    graph = paths.Graph(np.arange(8), *np.array(edges).T)
    stores = [(dest, node, 0) for dest, node in enumerate(store_nodes)]
    expected = brute.Roads(EIGHT_NODES, edges).labels(stores, k or len(stores))
    assert compute_labels(graph, store_nodes, k, np.ones(8, bool)) == expected


@thorough_settings
@given(edge_lists, st.sets(small, min_size=1), st.sampled_from([2, None]))
def test_shortcuts_give_border_nodes_the_labels_that_the_roads_do(edges, borders, k):
    roads = paths.Graph(np.arange(8), *np.array(edges).T)
    border = np.isin(range(8), [*borders])
    overlay = paths.shortcuts(roads, border)
    assert border[overlay[:, :2]].all()
    by_shortcuts = compute_labels(
        paths.Graph(np.arange(8), *overlay.T), borders, k, border
    )
    assert by_shortcuts == compute_labels(roads, borders, k, border)


def test_a_route_through_a_third_border_node_gets_no_shortcut():
    street = paths.Graph(
        np.arange(5), np.arange(4), np.arange(1, 5), *np.ones((2, 4), int)
    )
    found = paths.shortcuts(street, np.arange(5) % 2 == 0)
    assert sorted(found.tolist()) == [[0, 2, 2, 2, 1], [2, 4, 2, 2, 3]]


@thorough_settings
@given(
    st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1), small
)
def test_linked_nodes_share_a_root(links, salt):
    roots = {
        row["node"]: row["root"]
        for row in local_roots(arrow("ab", links), salt).to_pylist()
    }
    found = {
        frozenset(node for node in roots if roots[node] == root)
        for root in roots.values()
    }
    assert found == brute.pieces(roots, links)


def trace_remaining_rings(subject, erasers, side: float) -> list[dict]:
    """Find the corners tile by tile, link them along their lines, and trace the rings."""
    layers, edges, found = [(1, subject), *((None, rings) for rings in erasers)], [], []
    for layer, (ring,) in layers:
        for a, b in pairwise(ring):
            low, high, weight = (a, b, 1) if a[::-1] < b[::-1] else (b, a, -1)
            edges.append((layer, weight, *map(float, (*low, *high))))
    for corner in product(np.arange(0.0, 8, side).tolist(), repeat=2):
        depths = [
            (layer, 1, *[None] * 4)
            for layer, rings in layers
            if brute.holds(rings, *corner)
        ]
        rows = [(*row, *corner, side) for row in edges + depths]
        names = ("subject", "weight", "x1", "y1", "x2", "y2", "west", "south", "side")
        found += corners.corners_in_tile(arrow(names, rows)).to_pylist()

    def along_lines(line: str, way: str) -> list[int]:
        place = ("lat", "lat_rest", "lon", "lon_rest")
        keys = [
            (row[line], row[way], [row[way] * row[axis] for axis in place])
            for row in found
        ]
        return sorted(range(len(found)), key=keys.__getitem__)

    links = zip(
        along_lines("leaves", "leaving_way"), along_lines("arrives", "arrival_way")
    )
    linked = [
        found[corner] | {"corner": corner, "next": onward} for corner, onward in links
    ]
    return (
        corners.trace_rings(pa.Table.from_pylist(linked), 1e-12).to_pylist()
        if linked
        else []
    )


@thorough_settings
@given(
    st.lists(st.tuples(lattice_points, lattice_points, lattice_points), max_size=7),
    st.sampled_from([(1, 2.0), (1, 4.0), (0.1, 8.0)]),
    st.sampled_from([99, 10**6]),
)
def test_erasing_triangles_leaves_the_right_area(points, grid, pairs_at_once):
    triangles, (unit, side) = [], grid
    for a, b, c in points:
        turn = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        triangles += [[[a, b, c, a] if turn < 0 else [a, c, b, a]]] if turn else []
    square = [box(1, 1, 6, 6)]
    # In tenths, points that were in line are off it by a rounding error.
    scaled = [
        [[(x * unit, y * unit) for x, y in ring]] for (ring,) in (square, *triangles)
    ]
    with patch.object(corners, "PAIRS_AT_ONCE", pairs_at_once):
        rings = trace_remaining_rings(scaled[0], scaled[1:], side)
    expected = (
        brute.union_measures([square, *triangles])[0]
        - brute.union_measures(triangles)[0]
    )
    assert sum(ring["area"] for ring in rings) / unit**2 == pytest.approx(
        expected, abs=1e-9
    )
    for ring, passed in zip(rings, vertices([ring["ring"] for ring in rings])):
        assert len(set(passed)) == len(passed) - 1 and passed[0] == passed[-1]
        assert brute.holds([passed], ring["lon"], ring["lat"])


@thorough_settings
@given(st.sets(st.tuples(st.integers(-2, 2), st.integers(-2, 2)), min_size=1))
def test_rings_enclose_exactly_their_cells(cells):
    sides = {(*a, *b) for x, y in cells for a, b in pairwise(box(x, y, x + 1, y + 1))}
    exposed = np.array(
        [side for side in sides if (*side[2:], *side[:2]) not in sides], float
    )
    # Ends that miss their corner by a rounding error must still be joined.
    exposed[::3, 2] += 2e-7
    rings = vertices(
        assemble_polygon(pa.table(list(exposed.T), ["x1", "y1", "x2", "y2"]))[0].as_py()
    )
    assert all(ring[0] == ring[-1] for ring in rings)
    assert sum(
        (b[0] - a[0]) * a[1] for ring in rings for a, b in pairwise(ring)
    ) == len(cells)
    grid = [(x, y) for x in range(-3, 4) for y in range(-3, 4)]
    assert {(x, y) for x, y in grid if brute.holds(rings, x + 0.5, y + 0.5)} == cells


@pytest.mark.parametrize("target_count", [3, 2_000])
def test_an_approximate_search_serves_many_places_within_its_tolerance(target_count):
    random = np.random.default_rng(0)
    axes = ("x", "y")
    places = pa.table(list(random.uniform(0, 50_000, (2, 20_000))), axes)
    targets = pa.table(list(random.normal(25_000, 12_000, (2, target_count))), axes)
    targets = targets.append_column("id", pa.array(range(target_count)))

    def distances_and_searches(tolerance) -> tuple[np.ndarray, int]:
        search = neighbours.SearchConfig(6, axes, ("id",), None, False, tolerance)
        plain = neighbours.TargetIndex._search
        with patch.object(
            neighbours.TargetIndex, "_search", autospec=True, side_effect=plain
        ) as spy:
            lists, _ = neighbours.TargetIndex(search, targets).nearest(places)
        searches = sum(len(call.args[1]) for call in spy.call_args_list)
        return lists.flatten().field("distance_m").to_numpy(), searches

    (exact, all_places), (nearly, few) = map(distances_and_searches, (None, (0.1, 50)))
    assert (exact <= nearly).all() and (nearly <= 1.1 * exact + 50).all()
    assert few < all_places / 3
