"""Compute spherical Voronoi cells and assemble their edges into polygon rings.

Each cell is computed in a gnomonic projection of the unit sphere, centred on its point. Great
circles project to straight lines, so the cell is exactly the intersection of the half-planes
``a * x + b * y <= c``, one per neighbour. Edges are oriented clockwise.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catchment.kernels.arrays import expand_ranges, list_array, matrix, run_starts

# Minimum number of chords used to approximate a full circle.
CHORDS = 24
# Vertices closer than this many degrees (about a centimetre) are merged.
VERTEX_TOLERANCE = 1e-7
_PARALLEL_TOLERANCE = 1e-12


def _unit_vectors(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    lam, phi = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])


class VoronoiCells:
    """Voronoi cells for a batch of points with ``neighbours``, clipped to ``radius`` radians.

    If a point's ``side`` is 1 or -1, its cell is also clipped to longitudes of that sign.
    """

    def __init__(self, points: pa.Table, radius: float):
        self._points = points
        self._radius = np.tan(radius)
        lon, lat = matrix(points, ("lon", "lat"))
        self._side = points["side"].to_numpy()
        axes = (lon + 90, 0 * lat), (lon, lat + 90), (lon, lat)
        self._east, self._north, self._up = (_unit_vectors(*axis) for axis in axes)

        nbrs = pa.Table.from_struct_array(
            pc.list_flatten(points["neighbours"]).combine_chunks()
        )
        parent = pc.list_parent_indices(points["neighbours"]).to_numpy()
        delta = _unit_vectors(*matrix(nbrs, ("lon", "lat"))) - self._up[:, parent]
        normals = [
            (axis[:, parent] * delta).sum(0) for axis in (self._east, self._north)
        ]
        split_cells = np.flatnonzero(self._side)
        all_cells = np.arange(len(lon))
        meridian = np.stack([-self._east[1], -self._north[1], self._up[1]]) * self._side
        bbox = np.array([[1, 0, -1, 0], [0, 1, 0, -1], [1.001 * self._radius] * 4])

        bisectors = [*normals, (delta**2).sum(0) / 2]
        lines = np.hstack(
            [bisectors, meridian[:, split_cells], np.tile(bbox, len(lon))]
        )
        cell = np.concatenate([parent, split_cells, np.repeat(all_cells, 4)])
        order = np.argsort(cell, kind="stable")
        self._cell = cell[order]
        self._lines = (lines / np.maximum(np.hypot(*lines[:2]), 1e-30))[:, order]
        self._neighbour = nbrs["node_id"].take(
            pa.array(order, mask=order >= len(parent))
        )
        self._first = np.searchsorted(self._cell, np.arange(len(lon) + 1))
        self._start, self._end = self._stretches()

    def _against_all_lines(self, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        index, line = expand_ranges(self._first[cell], self._first[cell + 1])
        return index, self._lines[:, line]

    def _stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Clip each line to its cell, returning offsets from its closest point to the origin."""
        line, (a, b, c) = self._against_all_lines(self._cell)
        line_a, line_b, line_c = self._lines[:, line]
        slope = a * line_b - b * line_a
        slack = c - line_c * (a * line_a + b * line_b)
        parallel = abs(slope) < _PARALLEL_TOLERANCE
        bound = np.where(parallel, np.where(slack < -_PARALLEL_TOLERANCE, -1, 1), slack)
        bound /= np.where(parallel, _PARALLEL_TOLERANCE, slope)
        is_upper_bound = parallel | (slope > 0)
        group_starts = np.flatnonzero(run_starts(line))
        return (
            np.maximum.reduceat(np.where(is_upper_bound, -np.inf, bound), group_starts),
            np.minimum.reduceat(np.where(is_upper_bound, bound, np.inf), group_starts),
        )

    def _at(self, line: np.ndarray, distance: np.ndarray) -> np.ndarray:
        a, b, c = self._lines[:, line]
        return np.stack([a * c + b * distance, b * c - a * distance])

    def _degrees(
        self, cell: np.ndarray, plane_xy: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offset = self._east[:, cell] * plane_xy[0] + self._north[:, cell] * plane_xy[1]
        x, y, z = self._up[:, cell] + offset
        lon = np.degrees(np.arctan2(y, x))
        side = self._side[cell]
        return np.where(side, side * abs(lon), lon), np.degrees(
            np.arctan2(z, np.hypot(x, y))
        )

    def corners(self) -> pa.Table:
        """Append vertices as ``corners``. A cell is complete if no other point is nearer to any."""
        line = np.flatnonzero(self._start < self._end)
        lon, lat = self._degrees(self._cell[line], self._at(line, self._start[line]))
        vertices = pa.StructArray.from_arrays([lon, lat], ["lon", "lat"])
        counts = np.bincount(self._cell[line], minlength=len(self._points))
        return self._points.append_column("corners", list_array(counts, vertices))

    def sides(self) -> pa.Table:
        """Return edges with any adjacent ``neighbour``. Edges on the clip circle are ``open``."""
        half_chord = np.sqrt(np.maximum(self._radius**2 - self._lines[2] ** 2, 0))
        start = np.maximum(self._start, -half_chord)
        end = np.minimum(self._end, half_chord)
        line = np.flatnonzero(start < end)
        cell, ends = self._cell[line], [
            self._at(line, offset[line]) for offset in (start, end)
        ]
        on_circle = np.concatenate(
            [(start == -half_chord)[line], (end == half_chord)[line]]
        )
        arc_cell, *arc_ends = self._rim(
            np.tile(cell, 2)[on_circle], np.hstack(ends)[:, on_circle]
        )

        cell, is_open = np.append(cell, arc_cell), np.arange(
            len(cell) + len(arc_cell)
        ) >= len(cell)
        (x1, y1), (x2, y2) = (
            self._degrees(cell, np.hstack(pair)) for pair in zip(ends, arc_ends)
        )
        line = pa.array(np.pad(line, (0, len(arc_cell))), mask=is_open)
        node = self._points["node_id"].take(cell)
        neighbour = self._neighbour.take(line)
        ends = {"x1": x1, "y1": y1, "x2": x2, "y2": y2}
        return pa.table({"node": node, "neighbour": neighbour, "open": is_open, **ends})

    def _rim(
        self, cell: np.ndarray, intersections: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return chords approximating the clip circle in each cell, given edge intersections."""
        outside = (
            np.maximum(self._start**2, self._end**2) + self._lines[2] ** 2
            > self._radius**2
        )
        clipped_cells = np.unique(self._cell[outside & (self._start < self._end)])
        cell = np.append(cell, np.repeat(clipped_cells, CHORDS + 1))
        angles = np.linspace(-np.pi, np.pi, CHORDS + 1)
        bearing = np.append(
            np.arctan2(*intersections), np.tile(angles, len(clipped_cells))
        )
        order = np.lexsort((bearing, cell))
        cell, bearing = cell[order], bearing[order]

        def to_circle_points(bearings: np.ndarray) -> np.ndarray:
            return self._radius * np.stack([np.sin(bearings), np.cos(bearings)])

        arc = np.flatnonzero(cell[:-1] == cell[1:])
        x, y = to_circle_points((bearing[arc] + bearing[arc + 1]) / 2)
        arc_index, (a, b, c) = self._against_all_lines(cell[arc])
        arc = np.delete(arc, arc_index[a * x[arc_index] + b * y[arc_index] > c])
        return (
            cell[arc],
            to_circle_points(bearing[arc]),
            to_circle_points(bearing[arc + 1]),
        )


def outer_sides(labels: pa.Table, sides: pa.Table) -> pa.Table:
    """Return ``node_count`` and ``sides`` per ``dest``, excluding edges between its own nodes."""
    node_dests = labels.select(["node", "dest"])
    nbr_dests = node_dests.rename_columns(["neighbour", "dest"])
    adjacency = sides.select(["node", "neighbour"]).append_column(
        "side", [np.arange(len(sides))]
    )
    edges = node_dests.join(adjacency, "node", join_type="inner", use_threads=False)
    outer = edges.join(
        nbr_dests, nbr_dests.column_names, join_type="left anti", use_threads=False
    )
    dest, edge = matrix(outer.sort_by("dest"), ("dest", "side"))
    dests, node_counts = np.unique(node_dests["dest"].to_numpy(), return_counts=True)
    counts = np.bincount(np.searchsorted(dests, dest), minlength=len(dests))
    columns = [column.combine_chunks().take(edge) for column in sides.columns]
    edge_lists = list_array(
        counts, pa.StructArray.from_arrays(columns, sides.column_names)
    )
    return pa.table({"dest": dests, "node_count": node_counts, "sides": edge_lists})


def outline(parts: pa.Table) -> pa.Table:
    """Merge one destination's per-tile ``outer_sides`` into a polygon, dissolving shared edges."""
    sides = pa.Table.from_struct_array(pc.list_flatten(parts["sides"]).combine_chunks())
    sides = sides.filter(pc.invert(pc.is_in(sides["neighbour"], sides["node"])))
    return pa.table(
        {
            "dest": parts["dest"][:1],
            "node_count": pa.array([pc.sum(parts["node_count"])]),
            "clipped": pa.array([pc.any(sides["open"])]),
            "rings": assemble_polygon(sides),
        }
    )


def assemble_polygon(sides: pa.Table) -> pa.Array:
    """Assemble directed edges from (x1, y1) to (x2, y2) into the closed rings of one polygon."""
    snapped = np.rint(matrix(sides, ("x1", "y1", "x2", "y2")) / VERTEX_TOLERANCE)
    starts, ends = np.unique(snapped, axis=1).reshape(2, 2, -1).transpose(0, 2, 1) @ [
        1,
        1j,
    ]
    starts, ends = starts[starts != ends], ends[starts != ends]

    outgoing = defaultdict(list)
    for edge, vertex in enumerate(starts.tolist()):
        outgoing[vertex].append(edge)
    successors = [
        outgoing[vertex].pop() if outgoing[vertex] else None for vertex in ends.tolist()
    ]
    # Adjacent cells may have rounded a shared vertex differently.
    unmatched = [edge for unused in outgoing.values() for edge in unused]
    for edge in (
        edge for edge, next_edge in enumerate(successors) if next_edge is None
    ):
        successors[edge] = unmatched.pop(abs(starts[unmatched] - ends[edge]).argmin())

    rings = []
    for edge in range(len(successors)):
        ring = [edge]
        while successors[ring[-1]] is not None:
            ring.append(successors[ring[-1]])
            successors[ring[-2]] = None
        rings += [ring] if len(ring) > 3 else []
    vertices = starts[[edge for ring in rings for edge in ring]] / round(
        1 / VERTEX_TOLERANCE
    )
    points = pa.StructArray.from_arrays([vertices.real, vertices.imag], ["lon", "lat"])
    return list_array([len(rings)], list_array([len(ring) for ring in rings], points))
