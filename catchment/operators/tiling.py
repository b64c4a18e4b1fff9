"""Multidimensional range partitioning into tiles with roughly equal row counts.

Space is split into coarse partitions and each partition into tiles, with more levels if needed.
Each level is a table with one k-d tree per parent partition, built by a task from a sample of that
partition alone. Points are assigned to tiles with one join per level. As a result, no row, task or
query plan grows with the tile count, so the tile count is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from catchment.functions.sql import quote_all, compute_once
from catchment.kernels.cuts import build_split_tree
from catchment.session import broadcast_if_small
from catchment.sources.workspace import TableCache

# Maximum depth of the k-d trees at each level.
CUTS_PER_LEVEL = 10
SAMPLE_PER_PART = 32
MIN_SAMPLE = 4_096

_TREE_SCHEMA = "_tile int, _axes array<int>, _cuts array<double>, _firsts array<int>, _counts array<int>"
_SPLIT_OFFSET = "(_point[_axes[_node]] - _cuts[_node])"


@dataclass(frozen=True)
class _Level:
    trees: DataFrame
    depth: int
    parts: int


class Tiling:
    """Partitions space along its widest axes into ``count`` tiles of about ``tile_rows`` rows.

    Dense regions get small tiles and sparse regions large ones, and tile IDs preserve spatial
    locality. The tiles cover the entire space, so sampling affects only load balancing.
    An intermediate partition is identified by the ID of its first tile.
    """

    def __init__(
        self,
        df: DataFrame,
        axes: Sequence[str],
        rows: int,
        tile_rows: int,
        shelf: TableCache | None = None,
    ):
        self.count = max(1, math.ceil(rows / tile_rows))
        self._shelf = shelf or TableCache(df.sparkSession)
        self._levels: list[_Level] = []
        remaining_depth = (self.count - 1).bit_length()
        num_parents = 1
        while remaining_depth:
            depth = math.ceil(
                remaining_depth / math.ceil(remaining_depth / CUTS_PER_LEVEL)
            )
            num_partitions = num_parents << depth
            fraction = min(
                1.0, max(MIN_SAMPLE, num_partitions * SAMPLE_PER_PART) / rows
            )
            sample = self._descend(df.sample(fraction, seed=0), axes, keep=[])
            trees = self._shelf.keep(
                f"cuts_{len(self._levels)}", partial(_build_kd_trees, sample, depth)
            )
            # The first level is a single row.
            trees = broadcast_if_small(trees, 0 if num_parents == 1 else num_partitions)
            self._levels.append(_Level(trees, depth, num_partitions))
            remaining_depth = remaining_depth - depth
            num_parents = num_partitions

    def assign(self, df: DataFrame, axes: Sequence[str]) -> DataFrame:
        """Add each row's zero-based ``_tile`` and ``_margin``, its distance to the tile's edge."""
        return self._descend(df, axes, df.columns).drop("_point", "_tiles")

    def _at_root(
        self, df: DataFrame, axes: Sequence[str], keep: Sequence[str]
    ) -> DataFrame:
        point_expr = f"array({', '.join(f'double({axis})' for axis in axes)})"
        root_expr = compute_once(
            _point=point_expr,
            _tile="0",
            _tiles=str(self.count),
            _margin="double('inf')",
        )
        return df.selectExpr(*quote_all(keep), root_expr)

    def _descend(
        self, df: DataFrame, axes: Sequence[str], keep: Sequence[str]
    ) -> DataFrame:
        points = self._at_root(df, axes, keep)
        step_columns = {
            "_node": expr(f"2 * _node + if({_SPLIT_OFFSET} < 0, 0, 1)"),
            "_margin": expr(f"least(_margin, abs({_SPLIT_OFFSET}))"),
        }
        for level in self._levels:
            points = points.join(level.trees, "_tile", "left").selectExpr(
                "*", "1 AS _node"
            )
            for _ in range(level.depth):
                points = points.withColumns(step_columns)
            points = points.selectExpr(
                *quote_all(keep), "_point", "_margin", _leaf_partition_expr()
            )
        return points

    def boxes(
        self, tiled: DataFrame, lows: Sequence[str], highs: Sequence[str]
    ) -> list[DataFrame]:
        """Compute the bounding box of each partition's rows at every level, for ``in_reach``."""
        bounds = {f"_low{i}": (F.min, axis) for i, axis in enumerate(lows)}
        bounds |= {f"_high{i}": (F.max, axis) for i, axis in enumerate(highs)}
        agg_exprs = [
            agg_func(name).alias(name) for name, (agg_func, _) in bounds.items()
        ]
        bound_exprs = (
            f"double({axis}) AS {name}" for name, (_, axis) in bounds.items()
        )
        extents = tiled.selectExpr("_tile", *bound_exprs)
        boxes = []
        for level_index, level in reversed(list(enumerate(self._levels))):
            compute_boxes = partial(extents.groupBy("_tile").agg, *agg_exprs)
            level_boxes = self._shelf.keep(f"boxes_{level_index}", compute_boxes)
            boxes.insert(0, broadcast_if_small(level_boxes, level.parts))
            child_to_parent = level.trees.selectExpr(
                "explode(array_distinct(_firsts))", "_tile"
            )
            extents = level_boxes.join(
                child_to_parent.toDF("_tile", "_district"), "_tile", "left"
            )
            extents = extents.selectExpr("coalesce(_district, _tile) AS _tile", *bounds)
        return boxes

    def in_reach(
        self,
        places: DataFrame,
        axes: Sequence[str],
        box_axes: Sequence[str],
        boxes: Sequence[DataFrame],
    ) -> DataFrame:
        """Pair each place with every ``_tile`` whose box is within Euclidean distance ``_reach``."""
        candidates = self._at_root(places, axes, places.columns)
        child_nodes_expr = f"""explode(CASE
            WHEN {_SPLIT_OFFSET} < -_reach THEN array(2 * _node)
            WHEN {_SPLIT_OFFSET} <= _reach THEN array(2 * _node, 2 * _node + 1)
            ELSE array(2 * _node + 1) END)"""
        axis_gaps = (
            f"greatest(0, _low{i} - ({x}), ({x}) - _high{i})"
            for i, x in enumerate(box_axes)
        )
        within_radius = (
            f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in axis_gaps)}) <= _reach"
        )
        for level, level_boxes in zip(self._levels, boxes):
            candidates = candidates.join(level.trees, "_tile", "left").selectExpr(
                "*", "1 AS _node"
            )
            for _ in range(level.depth):
                candidates = candidates.withColumn("_node", expr(child_nodes_expr))
            candidates = candidates.selectExpr(
                *quote_all(places.columns), "_point", _leaf_partition_expr()
            )
            candidates = (
                candidates.join(level_boxes, "_tile")
                .where(within_radius)
                .select(*quote_all(candidates.columns))
            )
        return candidates.select(*quote_all(places.columns), "_tile")


def _leaf_partition_expr() -> str:
    """Return SQL for a leaf's partition. Unsampled partitions have no tree and stay unsplit."""
    return compute_once(
        _tile="coalesce(_firsts[_node], _tile)", _tiles="coalesce(_counts[_node], 1)"
    )


def _build_kd_trees(sample: DataFrame, depth: int) -> DataFrame:
    partitions = sample.select("_tile", "_tiles", "_point").groupBy("_tile")
    return partitions.applyInArrow(
        lambda points: build_split_tree(points, depth), _TREE_SCHEMA
    )
