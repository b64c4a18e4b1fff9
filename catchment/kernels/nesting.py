"""Assemble non-crossing rings into polygons with holes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from catchment.kernels.arrays import list_array, matrix, run_starts
from catchment.kernels.corners import PAIRS_AT_ONCE


def nest_rings(rings: pa.Table, min_area: float) -> pa.Table:
    """Return each polygon's ``subject`` and ``rings``, given all traced rings of each subject.

    Each hole is assigned to the smallest enclosing shell, never to an island inside the hole.
    Holes follow their shell, sorted by their vertices. Polygons with a net area below
    ``min_area`` are dropped.
    """
    ring_array = rings["ring"].combine_chunks()
    offsets = ring_array.offsets.to_numpy()
    xy = np.stack([axis.to_numpy() for axis in ring_array.values.flatten()])
    area = rings["area"].to_numpy()
    interior_points = matrix(rings, ("lon", "lat"))
    subject = rings["subject"].combine_chunks().dictionary_encode().indices.to_numpy()

    parent = np.arange(len(rings))
    by_area = np.lexsort((area, subject))
    for group in np.split(by_area, np.flatnonzero(run_starts(subject[by_area]))):
        holes = group[area[group] < 0]
        for shell in group[area[group] > 0]:
            candidates = holes[-area[holes] <= area[shell]]
            if len(candidates):
                ring = xy[:, offsets[shell] : offsets[shell + 1]]
                parent[
                    candidates[_ring_contains(ring, interior_points[:, candidates])]
                ] = shell
                holes = holes[parent[holes] == holes]

    net_area = np.bincount(parent, area, len(rings))
    selected = np.flatnonzero((area[parent] > 0) & (net_area[parent] >= min_area))
    first, second = (xy[::-1, offsets[selected] + vertex] for vertex in (0, 1))
    selected = selected[
        np.lexsort((*second, *first, area[selected] < 0, parent[selected]))
    ]
    shells, counts = np.unique(parent[selected], return_counts=True)
    polygons = list_array(counts, ring_array.take(selected))
    return pa.table({"subject": rings["subject"].take(shells), "rings": polygons})


def _ring_contains(ring: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Test which points lie inside a closed ring by eastward ray casting (even-odd rule)."""
    (x, y), crossings = ring, np.zeros(points.shape[1], int)
    in_bbox = np.flatnonzero(
        ((points.T >= ring.min(1)) & (points.T <= ring.max(1))).all(1)
    )
    batch_size = PAIRS_AT_ONCE // len(x) + 1
    for start in range(0, len(in_bbox), batch_size):
        batch = in_bbox[start : start + batch_size]
        below = y <= points[1, batch, None]
        point, edge = np.nonzero(below[:, :-1] != below[:, 1:])
        lon, lat = points[:, batch[point]]
        crossing_x = x[edge] + (x[edge + 1] - x[edge]) * (
            (lat - y[edge]) / (y[edge + 1] - y[edge])
        )
        crossings[batch] = np.bincount(point[crossing_x > lon], minlength=len(batch))
    return crossings % 2 == 1
