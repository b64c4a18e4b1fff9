"""Brute-force reference implementations that use different algorithms from the library."""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np


def metres(lon_a, lat_a, lon_b, lat_b):
    lam_a, phi_a, lam_b, phi_b = map(np.radians, (lon_a, lat_a, lon_b, lat_b))
    lon_term = np.cos(phi_a) * np.cos(phi_b) * np.sin((lam_b - lam_a) / 2) ** 2
    half_angle = np.arcsin(
        np.sqrt(np.minimum(1, np.sin((phi_b - phi_a) / 2) ** 2 + lon_term))
    )
    return np.floor(2 * 6_371_008.8 * half_angle + 0.5).astype(int)


def has_valid_coordinates(lon, lat) -> bool:
    return lon is not None and lat is not None and abs(lon) <= 180 and abs(lat) <= 90


def nearest(lon, lat, targets, k) -> list[tuple]:
    """Return (distance, id) for the k nearest (id, lon, lat) targets."""
    targets = [target for target in targets if has_valid_coordinates(*target[1:3])]
    if not targets or not has_valid_coordinates(lon, lat):
        return []
    ids, lons, lats = zip(*(target[:3] for target in targets))
    return sorted(zip(metres(lon, lat, lons, lats).tolist(), ids))[:k]


def make_edge_case_points(rng: np.random.Generator, count: int) -> list[tuple]:
    """Generate clustered, duplicate, antimeridian, polar, sparse and invalid points."""
    group_size = count // 8

    def sample_cluster(lon, lat, lon_std, lat_std, size=group_size):
        lons = (lon + rng.normal(0, lon_std, size) + 180) % 360 - 180
        return list(
            zip(
                lons.tolist(),
                (lat + rng.normal(0, lat_std, size)).clip(-90, 90).tolist(),
            )
        )

    return [
        *sample_cluster(10, 50, 0.05, 0.03, 2 * group_size),
        *sample_cluster(10.01, 50.01, 2e-5, 2e-5),
        *[(10.02, 50.0)] * (2 * group_size),
        *sample_cluster(180, -45, 0.05, 0.03),
        *sample_cluster(0, 89.97, 120, 0.02),
        *sample_cluster(0, 0, 120, 50),
        *[(0.0, 0.0), (180.0, -45.0), (-180.0, -45.0), (33.0, -90.0)],
        *INVALID_COORDINATES,
    ]


INVALID_COORDINATES = [
    (None, None),
    (1.0, None),
    (float("nan"), 0.0),
    (999.0, 999.0),
    (40.0, -150.0),
]


def holds(rings, lon, lat) -> bool:
    """Run an exact even-odd test on the point, perturbed slightly east and far less north."""
    x = Fraction(lon) + Fraction(1, 10**40)
    y = Fraction(lat) + Fraction(1, 10**80)
    inside = False
    for ring in rings or []:
        for a, b in pairwise(ring):
            if min(a[1], b[1]) <= lat < max(a[1], b[1]):
                (x1, y1), (x2, y2) = map(Fraction, a), map(Fraction, b)
                inside ^= x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return inside


def covers(rings, lon, lat) -> bool:
    return holds(rings, lon, lat) or any(
        min(x1, x2) <= lon <= max(x1, x2)
        and min(y1, y2) <= lat <= max(y1, y2)
        and (x2 - x1) * (lat - y1) == (y2 - y1) * (lon - x1)
        for ring in rings or []
        for (x1, y1), (x2, y2) in pairwise(ring)
    )


def classify_points(rings, lons, lats) -> tuple[np.ndarray, np.ndarray]:
    """Return a point-in-polygon mask and approximate distances to the boundary in metres."""
    points = np.asarray(lons) + 1j * np.asarray(lats)
    inside = np.zeros(len(points), bool)
    min_distance = np.full(len(points), np.inf)
    for a, b in (
        edge for ring in rings for edge in pairwise(complex(*v) for v in ring)
    ):
        if a != b:
            rotated = (points - a) * (b - a).conjugate()
            in_y_range = (a.imag <= points.imag) != (b.imag <= points.imag)
            inside ^= in_y_range & (rotated.imag * (b - a).imag > 0)
            closest = a + (b - a) * (rotated.real / abs(b - a) ** 2).clip(0, 1)
            min_distance = np.minimum(min_distance, abs(points - closest))
    return inside, min_distance * 111_195


def compute_centroid(rings) -> tuple[float, float]:
    """Return the centroid of a point or polygon, regardless of ring winding order."""
    if len(rings[0]) == 1:
        return rings[0][0]
    moments = np.zeros(3)
    for ring in rings:
        a = np.array(ring[:-1]) - rings[0][0]
        b = np.array(ring[1:]) - rings[0][0]
        cross = a[:, 0] * b[:, 1] - a[:, 1] * b[:, 0]
        is_hole = holds([other for other in rings if other is not ring], *ring[0])
        sign = np.sign(cross.sum()) * (-1 if is_hole else 1)
        moments += sign * np.append(cross @ (a + b) / 3, cross.sum())
    return tuple(moments[:2] / moments[2] + rings[0][0])


def union_measures(polygons) -> tuple[float, float]:
    """Return the area and perimeter of a polygon union by splitting edges at intersections and
    keeping the segments that have the union on one side only."""
    edges = [
        (*a, *b)
        for rings in polygons
        for ring in rings
        for a, b in pairwise(ring)
        if a != b
    ]
    if not edges:
        return 0.0, 0.0
    edges = np.array(edges, float)
    x1, y1, x2, y2 = (edges - np.tile(edges[0, :2], 2)).T
    y_min = np.minimum(y1, y2)
    y_max = np.maximum(y1, y2)
    area = perimeter = 0.0
    for x, y, dx, dy in zip(x1, y1, x2 - x1, y2 - y1):
        in_y_range = (y_min <= max(y, y + dy) + 1e-9) & (y_max >= min(y, y + dy) - 1e-9)
        ax = x1[in_y_range] - x
        ay = y1[in_y_range] - y
        bx = x2[in_y_range] - x
        by = y2[in_y_range] - y
        side_a = dx * ay - dy * ax
        side_b = dx * by - dy * bx
        intersects = (side_a * side_b <= 0) & (side_a != side_b)
        splits = (ax * by - ay * bx)[intersects] / (side_b - side_a)[intersects]
        splits = np.unique(np.concatenate([[0, 1], splits.clip(0, 1)]))
        midpoints = (splits[1:, None] + splits[:-1, None]) / 2
        length = np.hypot(dx, dy)
        winding_numbers = []
        for offset in (1e-12 / length, -1e-12 / length):
            px = midpoints * dx - offset * dy
            py = midpoints * dy + offset * dx
            west_of = ((bx - ax) * (py - ay) - (by - ay) * (px - ax)) * (by - ay) > 0
            winding_numbers.append(
                (((ay <= py) != (by <= py)) * west_of * np.sign(ay - by)).sum(axis=1)
            )
        left, right = winding_numbers
        is_boundary = (left == 0) & (right > 0)
        fraction = (np.diff(splits)[is_boundary] / right[is_boundary]).sum()
        area = area + fraction * (y * dx - x * dy) / 2
        perimeter = perimeter + fraction * length
    return area, perimeter


class Roads:
    """A road network of (id, lon, lat) nodes and (src, dst, time, length) edges."""

    def __init__(self, nodes, edges):
        self.ids, self.lons, self.lats = map(np.array, zip(*sorted(nodes)))
        node_ids = set(self.ids.tolist())
        self.cost = {}
        self.into = defaultdict(set)
        for src, dst, time, length in edges:
            if (
                src != dst
                and {src, dst} <= node_ids
                and (time or 0) > 0
                and (length or 0) > 0
            ):
                self.cost[src, dst] = min(
                    self.cost.get((src, dst), (time, length)), (time, length)
                )
                self.into[dst].add(src)

    def snap(self, lon, lat) -> int:
        return int(self.ids[metres(lon, lat, self.lons, self.lats).argmin()])

    def towards(self, target: int) -> dict[int, tuple]:
        """Run Dijkstra to get (time, length, lowest next hop) for each node that reaches target."""
        settled, queue = {}, [(0, 0, target, target)]
        while queue:
            time, length, next_hop, node = heapq.heappop(queue)
            if node not in settled:
                settled[node] = (time, length, next_hop)
                for src in self.into[node]:
                    edge_time, edge_length = self.cost[src, node]
                    heapq.heappush(
                        queue, (time + edge_time, length + edge_length, node, src)
                    )
        return settled

    def labels(self, destinations, k: int) -> list[tuple]:
        """Return (node, dest, time, length, next hop) for each node's k fastest destinations.

        Destinations are (id, lon, lat) tuples.
        """
        top_k_by_node = defaultdict(list)
        for dest, lon, lat in destinations:
            for node, (time, length, next_hop) in self.towards(
                self.snap(lon, lat)
            ).items():
                top_k_by_node[node] = sorted(
                    [*top_k_by_node[node], (time, dest, length, next_hop)]
                )[:k]
        return sorted(
            (node, dest, time, length, next_hop)
            for node, top_k in top_k_by_node.items()
            for time, dest, length, next_hop in top_k
        )

    def cost_of(self, path) -> tuple[int, int]:
        edge_costs = [self.cost[edge] for edge in pairwise(path)]
        return sum(time for time, _ in edge_costs), sum(
            length for _, length in edge_costs
        )


def pieces(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


def parse_shape(text, known_wkids) -> tuple:
    """Parse a shape's JSON into (status, geometry type, wkid, parts)."""
    try:
        shape = json.loads(text)
        if "x" in shape:
            geom_type, parts = "Point", [[[shape["x"], shape["y"]]]]
        else:
            geom_type, parts = (
                ("Polygon", shape["rings"])
                if "rings" in shape
                else ("Polyline", shape["paths"])
            )
        parts = [[(x + 0.0, y + 0.0) for x, y in part] for part in parts]
    except (TypeError, ValueError, KeyError):
        return "unreadable", None, None, None
    wkid = shape.get("spatialReference", {}).get("wkid")
    min_vertices = {"Point": 1, "Polyline": 2, "Polygon": 4}[geom_type]
    is_complete = parts and all(
        len(p) >= min_vertices and (geom_type != "Polygon" or p[0] == p[-1])
        for p in parts
    )
    status = (
        "unknown_wkid"
        if wkid not in known_wkids
        else "ok" if is_complete else "incomplete"
    )
    return status, geom_type, wkid, parts


def project(crs: dict, lon, lat):
    """Project WGS84 degrees into ``crs`` using closed-form formulas and quadrature."""
    a = crs["semi_major_m"]
    flattening = 1 / crs["inverse_flattening"]
    e = np.sqrt(flattening * (2 - flattening))
    lam, phi = np.radians(lon), np.radians(lat)
    if len(crs["datum_shifts"]):
        lam, phi = _invert_datum_shift(a, e, crs["datum_shifts"][0], lam, phi)
    if crs["projection"] == "geographic":
        return (
            (np.degrees(lam), np.degrees(phi))
            if len(crs["datum_shifts"])
            else (lon, lat)
        )

    def isometric_lat(p):
        return np.arctanh(np.sin(p)) - e * np.arctanh(e * np.sin(p))

    def parallel_radius(p):
        return np.cos(p) / np.sqrt(1 - (e * np.sin(p)) ** 2)

    def authalic_q(p):
        return (1 - e * e) * (
            np.sin(p) / (1 - (e * np.sin(p)) ** 2) + np.arctanh(e * np.sin(p)) / e
        )

    def meridian_arc(p):
        samples = zip(*np.polynomial.legendre.leggauss(16))
        weighted_sum = sum(
            w * (1 - (e * np.sin(p * (t + 1) / 2)) ** 2) ** -1.5 for t, w in samples
        )
        return (1 - e * e) * p / 2 * weighted_sum

    lam0, phi0, phi1, phi2 = (
        np.radians(crs[key] or 0) for key in ("lon_0", "lat_0", "lat_1", "lat_2")
    )
    lam = np.angle(np.exp(1j * (lam - lam0)))
    if crs["projection"] == "web_mercator":
        x, y = lam, np.arctanh(np.sin(phi))
    elif crs["projection"] == "transverse_mercator":
        complex_lat = phi + 0j
        for _ in range(12):
            complex_lat = np.arcsin(
                np.tanh(
                    isometric_lat(phi)
                    + 1j * lam
                    + e * np.arctanh(e * np.sin(complex_lat))
                )
            )
        x = meridian_arc(complex_lat).imag
        y = meridian_arc(complex_lat).real - meridian_arc(phi0)
    else:
        if crs["projection"] == "albers":
            n = (parallel_radius(phi1) ** 2 - parallel_radius(phi2) ** 2) / (
                authalic_q(phi2) - authalic_q(phi1)
            )
            radii = [
                np.sqrt(
                    parallel_radius(phi1) ** 2 + n * (authalic_q(phi1) - authalic_q(p))
                )
                / n
                for p in (phi0, phi)
            ]
        else:
            n = np.log(parallel_radius(phi1) / parallel_radius(phi2)) / (
                isometric_lat(phi2) - isometric_lat(phi1)
            )
            radii = [
                parallel_radius(phi1)
                / n
                * np.exp(n * (isometric_lat(phi1) - isometric_lat(p)))
                for p in (phi0, phi)
            ]
        x = radii[1] * np.sin(n * lam)
        y = radii[0] - radii[1] * np.cos(n * lam)
    scale = a * (crs["scale_factor"] or 1)
    unit = crs["unit_m"] or 1
    false_easting = crs["false_east_m"] or 0
    false_northing = crs["false_north_m"] or 0
    return (scale * x + false_easting) / unit, (scale * y + false_northing) / unit


def unproject(crs: dict, points: np.ndarray) -> np.ndarray:
    """Convert points to WGS84 degrees by inverting ``project`` with Newton's method."""
    if crs["wkid"] == 4326:
        return points

    def forward(degrees: np.ndarray) -> np.ndarray:
        return np.column_stack(project(crs, *degrees.T))

    centre = [crs["lon_0"] or 0.0, crs["lat_1"] or crs["lat_0"] or 0.0]
    guess = (
        points
        if crs["projection"] == "geographic"
        else np.tile(centre, (len(points), 1))
    )
    for _ in range(12):
        derivatives = [
            (forward(guess + step) - forward(guess)) / 1e-6 for step in 1e-6 * np.eye(2)
        ]
        residual = (points - forward(guess))[..., None]
        guess = guess + np.linalg.solve(np.stack(derivatives, axis=2), residual)[..., 0]
    return np.column_stack([(guess[:, 0] + 180) % 360 - 180, guess[:, 1]])


def _invert_datum_shift(a, e, shift, lam, phi):
    """Return the zero-height position that ``shift`` maps onto the WGS84 normal at (lam, phi)."""
    wgs84_e2 = (2 - 1 / 298.257223563) / 298.257223563
    normal = np.array(
        [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)]
    )
    point = normal * 6_378_137 / np.sqrt(1 - wgs84_e2 * np.sin(phi) ** 2)
    point = (point.T * [1, 1, 1 - wgs84_e2] - [shift["dx"], shift["dy"], shift["dz"]]).T
    for _ in range(5):
        height = (
            np.sqrt(point[0] ** 2 + point[1] ** 2 + point[2] ** 2 / (1 - e * e)) - a
        )
        point = point - height * normal
    return np.arctan2(point[1], point[0]), np.arctan2(
        point[2], (1 - e * e) * np.hypot(*point[:2])
    )
