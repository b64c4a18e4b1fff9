"""Compute the corners of a polygon difference per tile and assemble linked corners into rings.

Edges point upwards, or eastwards if horizontal. An edge's ``weight`` is the change in winding depth
when crossing it from left to right. A *node* is a vertex or an intersection, and a *half-edge* is
an incident edge directed away from a node. In an angular sweep around a node, each half-edge
changes its layer's depth. Each sector inside a subject and outside all erase polygons is a corner
of the difference.

Coordinates are exact rationals, so edges that touch, overlap or intersect at one point need no
tolerance, and adjacent tiles are always consistent. Floating point is used wherever rounding cannot
affect the result.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catchment.kernels.arrays import expand_ranges, list_array, matrix, run_starts

ERASE_LAYER = 0
# Number of node-edge or edge-edge pairs tested per batch.
PAIRS_AT_ONCE = 1 << 18
# Floating-point orientation tests are unreliable within this many degrees of an edge.
_ROUNDING_TOLERANCE = 1e-12


class _Points:
    """Points with rational coordinates (``xs``, ``ys``) / ``divisors`` in a tile's integer units.

    ``lon`` and ``lat`` hold the nearest doubles in degrees, and ``*_rest`` the rounding residuals.
    """

    def __init__(
        self, xs: np.ndarray, ys: np.ndarray, divisors: np.ndarray, scale: int
    ):
        self.xs, self.ys, self.divisors = xs, ys, divisors
        self.lon, self.lon_rest = _to_degrees(xs, divisors * scale)
        self.lat, self.lat_rest = _to_degrees(ys, divisors * scale)

    def north_of(self, point: np.ndarray, lat: np.ndarray) -> np.ndarray:
        """Return each point's northward offset from ``lat``. Only the sign is exact."""
        return self.lat[point] - lat + self.lat_rest[point]

    def east_of(self, point: np.ndarray, lon: np.ndarray) -> np.ndarray:
        return self.lon[point] - lon + self.lon_rest[point]


def _to_degrees(units: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nearest = (units / scale).astype(float)
    numer, denom = _as_fractions(nearest)
    return nearest, ((units * denom - numer * scale) / (scale * denom)).astype(float)


def _as_fractions(values: np.ndarray) -> np.ndarray:
    ratios = [value.as_integer_ratio() for value in values.tolist()]
    return np.array(ratios, object).reshape(-1, 2).T


class _Edges:
    """A tile's edges, sorted south to north, in both degrees and scaled integer coordinates."""

    def __init__(self, endpoints: np.ndarray, bbox: np.ndarray):
        self.x1, self.y1, self.x2, self.y2 = endpoints
        self.west, self.east = np.sort(endpoints[::2], axis=0)
        numer, denom = _as_fractions(np.column_stack([endpoints, bbox]).ravel())
        self.scale = denom.max()
        scaled = (numer * (self.scale // denom)).reshape(4, -1)
        self.box, (self.xs, self.ys) = scaled[:, -1], scaled[:2, :-1]
        self.dx, self.dy = scaled[2:, :-1] - scaled[:2, :-1]

    def nodes(self) -> np.ndarray:
        """Return the tile's distinct vertices and intersections as (x, y, divisor) rows."""
        ones = np.ones(len(self.xs), object)
        unique_nodes = self._in_tile(self.xs, self.ys, ones)
        unique_nodes |= self._in_tile(self.xs + self.dx, self.ys + self.dy, ones)
        edge_idx = np.arange(len(ones))
        stops = np.maximum(np.searchsorted(self.y1, self.y2), edge_idx + 1)
        for batch in np.array_split(
            edge_idx, (stops - edge_idx).sum() // PAIRS_AT_ONCE + 1
        ):
            a, b = expand_ranges(batch + 1, stops[batch])
            x_overlap = (self.west[batch[a]] < self.east[b]) & (
                self.west[b] < self.east[batch[a]]
            )
            unique_nodes |= self._in_tile(
                *self._crossings(batch[a[x_overlap]], b[x_overlap])
            )
        return np.array(sorted(unique_nodes), object).reshape(-1, 3)

    def most_on_one_level(self) -> int:
        num_ended = np.searchsorted(np.sort(self.y2), self.y1)
        return (np.arange(len(num_ended)) + 1 - num_ended).max(initial=0)

    def level_with(self, points: _Points) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, edge) index pairs where the edge spans the point's latitude."""
        order = np.argsort(points.lat)
        lat = points.lat[order]
        edge, rank = expand_ranges(
            lat.searchsorted(self.y1), lat.searchsorted(self.y2, "right")
        )
        return order[rank], edge

    def _crossings(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        det = self.dx[a] * self.dy[b] - self.dy[a] * self.dx[b]
        x, y = ((start[b] - start[a]) * np.sign(det) for start in (self.xs, self.ys))
        t_a, t_b = (x * self.dy[other] - y * self.dx[other] for other in (b, a))
        is_interior = (np.minimum(t_a, t_b) > 0) & (np.maximum(t_a, t_b) < abs(det))
        a, t, det = a[is_interior], t_a[is_interior], abs(det[is_interior])
        x, y = self.xs[a] * det + t * self.dx[a], self.ys[a] * det + t * self.dy[a]
        return x, y, det

    def _in_tile(self, x: np.ndarray, y: np.ndarray, divisor: np.ndarray) -> set[tuple]:
        west, south, east, north = (bound * divisor for bound in self.box)
        points = np.stack([x, y, divisor])[
            :, (west <= x) & (x < east) & (south <= y) & (y < north)
        ]
        return set(zip(*_reduce_fractions(points)))

    def rough_sides(
        self, lon: np.ndarray, lat: np.ndarray, edge: np.ndarray
    ) -> np.ndarray:
        """Return floating-point cross products, positive for points left of the edge.

        Uses exactly the same formula as the point-in-polygon join.
        """
        x1, y1 = self.x1[edge], self.y1[edge]
        return (self.x2[edge] - x1) * (lat - y1) - (self.y2[edge] - y1) * (lon - x1)

    def sides(self, points: _Points, point: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Like ``rough_sides``, but fall back to exact arithmetic when the sign is uncertain."""
        sides = self.rough_sides(points.lon[point], points.lat[point], edge)
        uncertain = (
            abs(sides)
            <= _ROUNDING_TOLERANCE * (self.east - self.west + self.y2 - self.y1)[edge]
        )
        point, edge = point[uncertain], edge[uncertain]
        offset_x = points.xs[point] - self.xs[edge] * points.divisors[point]
        offset_y = points.ys[point] - self.ys[edge] * points.divisors[point]
        sides[uncertain] = np.sign(self.dx[edge] * offset_y - self.dy[edge] * offset_x)
        return sides

    def is_left(self, sides: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Return 1 for points left of the edge and 0 otherwise.

        Ties are broken by symbolic perturbation: epsilon east, and a much smaller amount north.
        """
        return ((sides > 0) | (sides == 0) & (self.y1 == self.y2)[edge]).astype(int)

    def bearings(self) -> np.ndarray:
        """Rank edge directions counterclockwise, with 0 for due east."""
        is_upward = self.y1 < self.y2
        bearings = np.zeros(len(self.dy), int)
        # Distinct slopes differ by at least 1 / slope_scale.
        slope_scale = max(self.dy, default=0) ** 2
        slopes = -self.dx[is_upward] * slope_scale // self.dy[is_upward]
        bearings[is_upward] = 1 + np.unique(slopes, return_inverse=True)[1]
        return bearings

    def line_names(self) -> pa.Array:
        """Hash each edge's supporting line to an ID that is consistent across tiles."""
        coeffs = np.stack(
            [self.dx * self.scale, self.dy * self.scale, self.dx * self.ys]
        )
        coeffs[2] -= self.dy * self.xs
        lines = (repr(line).encode() for line in zip(*_reduce_fractions(coeffs)))
        return pa.array(
            [blake2b(line, digest_size=16).digest() for line in lines], pa.binary()
        )


def _reduce_fractions(triples: np.ndarray) -> np.ndarray:
    return triples // np.frompyfunc(math.gcd, 3, 1)(*triples)


def corners_in_tile(tile: pa.Table) -> pa.Table:
    """Return the corners of each ``subject`` after subtracting the erase layer (null subjects).

    A row without an edge gives its layer's winding depth at the tile's south-west corner. Output
    boundaries have the interior on their right. ``arrives`` and ``leaves`` identify a corner's
    incoming and outgoing lines, and the ``*_way`` columns give the direction: 1 upwards, else -1.
    """
    west, south, tile_size = (
        tile[name][0].as_py() for name in ("west", "south", "side")
    )
    tile = tile.sort_by("y1")
    subjects = tile["subject"].combine_chunks().dictionary_encode()
    layer = subjects.indices.fill_null(-1).to_numpy() + 1
    weight = tile["weight"].to_numpy()
    is_edge = tile["x1"].is_valid().to_numpy() & (len(subjects.dictionary) > 0)
    base_depths = np.bincount(layer, weight * ~is_edge, len(subjects.dictionary) + 1)
    layer, weight = layer[is_edge], weight[is_edge]
    bbox = np.array([west, south, west + tile_size, south + tile_size])
    edges = _Edges(matrix(tile.filter(is_edge), ("x1", "y1", "x2", "y2")), bbox)
    bearing = edges.bearings()
    line_ids = edges.line_names()
    nodes = edges.nodes()
    results = []

    tests_per_node = edges.most_on_one_level() + np.count_nonzero(edges.west <= west)
    for batch in np.array_split(
        nodes, len(nodes) * tests_per_node // PAIRS_AT_ONCE + 1
    ):
        points = _Points(*batch.T, edges.scale)
        pairs = edges.level_with(points)
        sides = edges.sides(points, *pairs)
        node, edge, sign = _find_crossings_from_corner(
            edges, points, *pairs, sides, west, south
        )
        depths = _WindingDepths(
            len(batch), base_depths, node, layer[edge], sign * weight[edge]
        )

        node, edge, direction = _find_incident_edges(
            edges, points, *(idx[sides == 0] for idx in pairs)
        )
        # The angular sweep starts just past due east, so due east sorts last.
        angle = (bearing[edge] + (direction < 0) * (len(bearing) + 1) - 1) % (
            2 * len(bearing) + 2
        )
        step = -direction * weight[edge]
        sector_layer, start, end = _remaining_sectors(
            depths, node, layer[edge], angle, step
        )
        coord_cols = ("lon", "lat", "lon_rest", "lat_rest")
        corners = {"subject": subjects.dictionary.take(sector_layer - 1)}
        corners |= {name: getattr(points, name)[node[start]] for name in coord_cols}
        corners |= {
            "arrives": line_ids.take(edge[start]),
            "arrival_way": -direction[start],
        }
        corners |= {"leaves": line_ids.take(edge[end]), "leaving_way": direction[end]}
        results.append(
            _drop_collinear_vertices(pa.table(corners), node[start], sector_layer)
        )
    return pa.concat_tables(results)


def _find_crossings_from_corner(
    edges: _Edges,
    points: _Points,
    point: np.ndarray,
    edge: np.ndarray,
    sides: np.ndarray,
    west: float,
    south: float,
) -> np.ndarray:
    """Find the edges crossed by a path north from the tile's corner, then east to each point.

    Return rows of point index, edge index and sign: 1 for left to right, -1 for right to left.
    """
    waypoints = _Points(
        edges.box[0] * points.divisors, points.ys, points.divisors, edges.scale
    )
    spans_lat = points.north_of(point, edges.y1[edge]) >= 0
    spans_lat &= points.north_of(point, edges.y2[edge]) < 0
    waypoint_is_left = edges.is_left(edges.sides(waypoints, point, edge), edge)
    eastward = point, edge, spans_lat * (waypoint_is_left - edges.is_left(sides, edge))

    west_edges = np.flatnonzero((edges.west <= west) & (west < edges.east))
    point, edge = (
        grid.ravel() for grid in np.meshgrid(np.arange(len(points.xs)), west_edges)
    )
    corner_is_left = edges.is_left(edges.rough_sides(west, south, edge), edge)
    northward = (
        point,
        edge,
        corner_is_left - edges.is_left(edges.sides(waypoints, point, edge), edge),
    )
    crossings = np.concatenate([eastward, northward], axis=1)
    return crossings[:, crossings[2] != 0]


def _find_incident_edges(
    edges: _Edges, points: _Points, node: np.ndarray, edge: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (node, edge, direction) half-edges for collinear node-edge pairs.

    The direction is 1 if the edge continues upwards from the node and -1 if downwards.
    """
    is_horizontal = (edges.y1 == edges.y2)[edge]
    start_offset, end_offset = (
        np.where(
            is_horizontal, points.east_of(node, x[edge]), points.north_of(node, y[edge])
        )
        for x, y in ((edges.x1, edges.y1), (edges.x2, edges.y2))
    )
    on_edge = (start_offset >= 0) & (end_offset <= 0)
    is_downward, pair = np.nonzero(
        [on_edge & (end_offset < 0), on_edge & (start_offset > 0)]
    )
    return node[pair], edge[pair], 1 - 2 * is_downward


class _WindingDepths:
    """The number of polygons per layer that enclose each node at the start of its angular sweep."""

    def __init__(self, nodes: int, base_depths: np.ndarray, node, layer, deltas):
        self.layers = len(base_depths)
        active_layers = np.flatnonzero(base_depths)
        base_keys = (np.arange(nodes)[:, None] * self.layers + active_layers).ravel()
        keys, idx = np.unique(
            np.append(base_keys, node * self.layers + layer), return_inverse=True
        )
        depths = np.bincount(
            idx, np.append(np.tile(base_depths[active_layers], nodes), deltas)
        )
        self.keys = keys[depths != 0]
        self._depths = np.append(depths[depths != 0], 0)

    def of(self, key: np.ndarray) -> np.ndarray:
        """Look up winding depths by key, where ``key = node * self.layers + layer``."""
        return self._depths[np.searchsorted(self.keys, key)] * np.isin(key, self.keys)


def _remaining_sectors(
    depths: _WindingDepths,
    node: np.ndarray,
    layer: np.ndarray,
    angle: np.ndarray,
    step: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the layer and the start and end half-edges of each sector in the difference.

    A *star* is the set of half-edges at a node that belong to one subject or to the erase layer.
    """
    key = node * depths.layers + layer
    stars = np.union1d(depths.keys, key)
    stars = stars[stars % depths.layers != ERASE_LAYER]
    star_node, star_layer = np.divmod(stars, depths.layers)
    erase_idx = np.flatnonzero(layer == ERASE_LAYER)
    subject_idx = np.flatnonzero(layer != ERASE_LAYER)
    shared, star = expand_ranges(
        *np.searchsorted(star_node, [node[erase_idx], node[erase_idx] + 1])
    )
    half_edge = np.append(erase_idx[shared], subject_idx)
    star = np.append(star, np.searchsorted(stars, key[subject_idx]))
    order = np.lexsort((angle[half_edge], star))
    half_edge, star = half_edge[order], star[order]

    # Depth changes sum to zero within each star, so one cumulative sum works for all stars.
    is_erase = layer[half_edge] == ERASE_LAYER
    in_subject = depths.of(stars)[star] + np.cumsum(step[half_edge] * ~is_erase) > 0
    erased = (
        depths.of(stars - star_layer + ERASE_LAYER)[star]
        + np.cumsum(step[half_edge] * is_erase)
        > 0
    )
    is_last = np.roll(run_starts(star, angle[half_edge]), -1)
    half_edge = half_edge[is_last]
    star = star[is_last]
    in_result = (in_subject & ~erased)[is_last]
    is_boundary = np.empty(len(star), bool)
    is_boundary[_next_in_run(star)] = in_result != in_result[_next_in_run(star)]
    half_edge = half_edge[is_boundary]
    star = star[is_boundary]
    in_result = in_result[is_boundary]
    return (
        star_layer[star[in_result]],
        half_edge[in_result],
        half_edge[_next_in_run(star)][in_result],
    )


def _next_in_run(keys: np.ndarray) -> np.ndarray:
    """Return the next index within each run of equal keys, wrapping around at the run's end."""
    next_idx = np.arange(1, len(keys) + 1)
    starts = run_starts(keys)
    next_idx[np.roll(starts, -1)] = np.flatnonzero(starts)
    return next_idx


def _drop_collinear_vertices(
    corners: pa.Table, node: np.ndarray, layer: np.ndarray
) -> pa.Table:
    """Drop collinear vertices unless another corner of the same subject shares the node."""
    starts = run_starts(node, layer)
    is_collinear = pc.equal(corners["arrives"], corners["leaves"]).to_numpy()
    return corners.filter(~(is_collinear & starts & np.roll(starts, -1)))


def trace_rings(corners: pa.Table, min_area: float) -> pa.Table:
    """Assemble closed rings by following the link from each ``corner`` to its ``next``.

    Boundaries are split at repeated points, so no ring touches itself. Each ring starts at its
    lexicographically smallest vertex. ``area`` is negative for holes, and (``lon``, ``lat``) is an
    interior point.
    """
    next_idx = pc.index_in(corners["next"], corners["corner"]).to_pylist()
    if None in next_idx:
        raise ValueError(
            "An outline does not close. Rings must be closed and must not cross."
        )
    points = list(zip(corners["lon"].to_pylist(), corners["lat"].to_pylist()))
    cycles = []
    for idx in range(len(points)):
        path: dict[tuple, int] = {}
        while next_idx[idx] is not None or path:
            if points[idx] in path:
                cycle = [path.popitem()[1]]
                while points[idx] in path:
                    cycle.append(path.popitem()[1])
                cycles.append(cycle[::-1])
            if next_idx[idx] is not None:
                path[points[idx]], next_idx[idx], idx = idx, None, next_idx[idx]

    xy = matrix(corners, ("lon", "lat"))
    rings = []
    areas = []
    for cycle in cycles:
        start = cycle.index(min(cycle, key=points.__getitem__))
        ring = cycle[start:] + cycle[: start + 1]
        x, y = xy[:, ring]
        area = math.fsum(np.diff(x) * (y[1:] - y[0] + (y[:-1] - y[0]))) / 2
        if abs(area) >= min_area:
            rings.append(ring)
            areas.append(area)
    interior_points = np.reshape(
        [_find_interior_point(*xy[:, ring]) for ring in rings], (-1, 2)
    )
    vertex_idx = [corner for ring in rings for corner in ring]
    vertices = pa.StructArray.from_arrays(list(xy[:, vertex_idx]), ["lon", "lat"])
    return pa.table(
        {
            "subject": corners["subject"].take(
                np.array([ring[0] for ring in rings], int)
            ),
            "ring": list_array(np.array(list(map(len, rings)), int), vertices),
            "area": np.array(areas),
            "lon": interior_points[:, 0],
            "lat": interior_points[:, 1],
        }
    )


def _find_interior_point(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Return the midpoint of a ring's widest interval on a scanline far from all its vertices."""
    sorted_y = np.sort(y)
    scan_y = sorted_y[np.diff(sorted_y).argmax() :][:2].mean()
    a = np.flatnonzero((y[:-1] <= scan_y) != (y[1:] <= scan_y))
    crossings = np.sort(
        x[a] + (x[a + 1] - x[a]) * ((scan_y - y[a]) / (y[a + 1] - y[a]))
    )
    intervals = np.append(crossings, [x[0], x[0]]).reshape(-1, 2)
    return intervals[np.diff(intervals).argmax()].mean(), scan_y
