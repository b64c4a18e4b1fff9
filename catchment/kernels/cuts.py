"""Compute the k-d tree splits for one spatial partition from a sample of its points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def build_split_tree(sample: pa.Table, depth: int) -> pa.Table:
    """Return one row with a k-d tree that partitions the ``_tiles`` tiles starting at ``_tile``.

    Node n routes a point to node 2n if it is below ``_cuts[n]`` on ``_axes[n]``, and otherwise to
    2n + 1. Node 1 is the root. ``_firsts`` and ``_counts`` give each node's range of tiles.
    """
    axes, first_tiles, tile_counts = np.zeros((3, 2 << depth), np.int32)
    splits = np.full(1 << depth, -np.inf)
    first_tiles[1], tile_counts[1] = (
        sample["_tile"][0].as_py(),
        sample["_tiles"][0].as_py(),
    )
    node_points = {
        1: pc.list_flatten(sample["_point"]).to_numpy().reshape(len(sample), -1)
    }
    for node in range(1, 1 << depth):
        points, left_tiles = node_points.pop(node), 0
        if tile_counts[node] > 1 and len(points) and np.ptp(points, axis=0).any():
            axes[node], left_tiles = (
                np.ptp(points, axis=0).argmax(),
                tile_counts[node] // 2,
            )
            values = np.sort(points[:, axes[node]])
            right_min = values[int(len(values) * (left_tiles / tile_counts[node]))]
            right_min = max(right_min, values[values > values[0]][0])
            splits[node] = right_min / 2 + values[values < right_min][-1] / 2
        is_left = points[:, axes[node]] < splits[node]
        node_points[2 * node], node_points[2 * node + 1] = (
            points[is_left],
            points[~is_left],
        )
        first_tiles[2 * node : 2 * node + 2] = (
            first_tiles[node],
            first_tiles[node] + left_tiles,
        )
        tile_counts[2 * node : 2 * node + 2] = (
            left_tiles,
            tile_counts[node] - left_tiles,
        )
    tree = {
        "_axes": axes[: len(splits)],
        "_cuts": splits,
        "_firsts": first_tiles,
        "_counts": tile_counts,
    }
    return pa.table(
        {"_tile": sample["_tile"][:1]} | {name: [arr] for name, arr in tree.items()}
    )
