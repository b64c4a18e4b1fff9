"""Planar measurements and point-in-polygon tests for polygons stored as arrays of closed rings.

A ring is an ``array<struct<lon, lat>>``. Exterior rings are clockwise and holes counterclockwise.
Edges are straight lines in lon/lat space and do not wrap at the antimeridian.
"""

from __future__ import annotations

RINGS_TYPE = "array<array<struct<lon: double, lat: double>>>"


def has_rings(rings: str = "rings") -> str:
    return f"coalesce(array_size({rings}) > 0, false)"


def ring_count(rings: str = "rings") -> str:
    return f"coalesce(array_size({rings}), 0)"


def vertex_count(rings: str = "rings") -> str:
    """Count all vertices, including each ring's closing vertex."""
    return f"coalesce(array_size(flatten({rings})), 0)"


def bounds(rings: str = "rings", x: str = "lon", y: str = "lat") -> list[str]:
    """Return the bounding box as west, south, east and north expressions."""
    return [
        f"{agg_func}(flatten({rings}).{axis})"
        for agg_func in ("array_min", "array_max")
        for axis in (x, y)
    ]


def _along(rings: str, edge_expr: str) -> str:
    """Return an array of ``edge_expr`` evaluated for each edge from vertex ``a`` to ``b``."""
    starts = "slice(ring, 1, greatest(0, size(ring) - 1))"
    ends = "slice(ring, 2, size(ring))"
    return f"flatten(transform({rings}, ring -> zip_with({starts}, {ends}, (a, b) -> {edge_expr})))"


def _sum_over_edges(rings: str, edge_expr: str) -> str:
    return f"aggregate({_along(rings, edge_expr)}, 0D, (total, part) -> total + part)"


def upward_edges(rings: str = "rings") -> str:
    """Return each edge as ``struct<x1, y1, x2, y2>`` with its lower endpoint first.

    This gives adjacent polygons bit-identical results on a shared boundary.
    """
    edge = "named_struct('x1', {0}.lon, 'y1', {0}.lat, 'x2', {1}.lon, 'y2', {1}.lat)"
    return _along(
        rings, f"if(a.lat <= b.lat, {edge.format('a', 'b')}, {edge.format('b', 'a')})"
    )


def length(rings: str = "rings") -> str:
    """Return the total length of all rings or polyline paths, or null if there are none."""
    return f"if({has_rings(rings)}, {_sum_over_edges(rings, 'hypot(b.lon - a.lon, b.lat - a.lat)')}, NULL)"


def signed_area(rings: str = "rings") -> str:
    """Return the signed area in square degrees, with clockwise rings positive.

    Latitudes are relative to the first vertex to keep precision for small polygons far from (0, 0).
    """
    base_lat = f"get(get({rings}, 0), 0).lat"
    return f"({_sum_over_edges(rings, f'(b.lon - a.lon) * ((a.lat - {base_lat}) + (b.lat - {base_lat}))')} / 2)"


def area(rings: str = "rings") -> str:
    """Return the area in square degrees, excluding holes, or null if there are no rings."""
    return f"if({has_rings(rings)}, abs({signed_area(rings)}), NULL)"


def _side(lon: str, lat: str) -> str:
    """Return the cross product: positive west of the upward edge ``e``, zero if collinear."""
    return f"(e.x2 - e.x1) * ({lat} - e.y1) - (e.y2 - e.y1) * ({lon} - e.x1)"


def holds(edges: str, lon: str = "lon", lat: str = "lat") -> str:
    """Test a point against upward edges using the half-open even-odd rule.

    Left and bottom boundaries are included; the others are excluded.
    """
    crosses_ray = f"e.y1 <= {lat} AND {lat} < e.y2 AND {_side(lon, lat)} > 0"
    return f"((size(filter({edges}, e -> {crosses_ray})) & 1) = 1)"


def covers(edges: str, lon: str = "lon", lat: str = "lat") -> str:
    """Test a point like ``holds``, but include all boundaries, even those of holes."""
    on_edge = (
        f"e.y1 <= {lat} AND {lat} <= e.y2 AND {_side(lon, lat)} = 0"
        f" AND least(e.x1, e.x2) <= {lon} AND {lon} <= greatest(e.x1, e.x2)"
    )
    return f"({holds(edges, lon, lat)} OR exists({edges}, e -> {on_edge}))"


def orient_rings(rings: str = "rings") -> str:
    """Orient exterior rings clockwise and holes counterclockwise. Rings must not cross.

    A ring is a hole if the midpoint of its first edge lies inside the other rings.
    """
    is_hole = holds(
        upward_edges(f"filter({rings}, (other, j) -> j != n)"),
        "((own[0].lon + own[1].lon) / 2)",
        "((own[0].lat + own[1].lat) / 2)",
    )
    is_clockwise = f"({signed_area('array(own)')} > 0)"
    return f"transform({rings}, (own, n) -> if({is_clockwise} = {is_hole}, reverse(own), own))"
