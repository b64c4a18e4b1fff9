"""Quadtree partitioning of edges into square tiles, with smaller tiles where edges are dense.

A tile is identified by ``west``, ``south`` and ``side``. The side is a power of two, so corner
coordinates are exact. The west and south borders are inclusive. Tiles without edges are omitted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from catchment.functions.sql import quote_all
from catchment.operators.joins import lookup_join
from catchment.sources.workspace import checkpoint_observing

TILE_COLUMNS = ["west", "south", "side"]
# Edges longer than this many tile sides are not counted, as subdividing only replicates them.
LONG_EDGE_SIDES = 64

_ROOT_SIDE = 1_024.0
_MIN_SIDE = 2.0**-32
# Upper bound, in degrees, on the rounding error of a point on an edge.
_TOLERANCE = 1e-12
_SPAN = "greatest(abs(x2 - x1), abs(y2 - y1))"


def edges_in_tiles(edges: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return one row per edge (x1, y1, x2, y2) and tile it intersects, plus the total row count.

    A tile is subdivided until it has at most ``capacity`` distinct edges. Long edges are not
    counted: they may overlap or meet at a point, where subdivision cannot separate them. An
    overfull tile can be split by several levels at once, to a size based on its mean edge span.
    """
    edges, metrics = checkpoint_observing(edges, span=f"coalesce(avg({_SPAN}), 0)")
    root_tile = dict(
        zip(TILE_COLUMNS, (-_ROOT_SIDE / 2, -_ROOT_SIDE / 2, _ROOT_SIDE)),
        _span=metrics["span"],
    )
    pending_edges = edges.withColumns(
        {name: lit(value) for name, value in root_tile.items()}
    )
    short_edge_hash = (
        f"if({_SPAN} <= {LONG_EDGE_SIDES} * side, xxhash64(x1, y1, x2, y2), NULL)"
    )
    leaf_dfs, row_count = [], 0
    while True:
        tiled_edges = _cut(pending_edges, edges.columns, capacity)
        overfull_tiles = (
            tiled_edges.groupBy(*TILE_COLUMNS)
            .agg(
                expr(f"count(DISTINCT {short_edge_hash}) AS _load"),
                expr(f"avg(least({_SPAN}, side)) AS _span"),
            )
            .where(f"_load > {capacity} AND side > {_MIN_SIDE}D")
        )
        tiled_edges, metrics = checkpoint_observing(
            lookup_join(tiled_edges, overfull_tiles, TILE_COLUMNS),
            crowded="count(_span)",
        )
        leaf_dfs.append(tiled_edges.where("_span IS NULL").drop("_load", "_span"))
        row_count += metrics["rows"] - metrics["crowded"]
        if not metrics["crowded"]:
            return reduce(DataFrame.union, leaf_dfs), row_count
        pending_edges = tiled_edges.where("_span IS NOT NULL")


def _cut(edges: DataFrame, columns: list[str], capacity: int) -> DataFrame:
    """Subdivide tiles and assign each edge to the subtiles it intersects, by grid column."""
    # Tile side at which a mesh of edges with the mean span roughly reaches capacity.
    target_side = f"pow(2, floor(log2(_span * {capacity**0.5}D)))"
    subtile_side = f"least(side / 2, greatest({target_side}, {_MIN_SIDE}D)) AS _finer"

    def grid_indices_expr(lower: str, upper: str, origin: str) -> str:
        first = f"floor(greatest({lower}, {origin}) / _finer)"
        last = f"floor(least({upper}, {origin} + side - _finer) / _finer)"
        return f"explode(if({first} <= {last}, sequence({first}, {last}), NULL))"

    def interpolate_y_expr(x_index: str, y_if_vertical: str) -> str:
        x = f"greatest(least(x1, x2), least(greatest(x1, x2), ({x_index}) * _finer))"
        return (
            f"if(x1 = x2, {y_if_vertical}, y1 + (y2 - y1) * (({x} - x1) / (x2 - x1)))"
        )

    y_min = f"least(_enters, _leaves) - {_TOLERANCE}D"
    y_max = f"greatest(_enters, _leaves) + {_TOLERANCE}D"
    return (
        edges.selectExpr("*", subtile_side)
        .selectExpr(
            "*",
            f"{grid_indices_expr('least(x1, x2)', 'greatest(x1, x2)', 'west')} AS _x",
        )
        .selectExpr(
            "*",
            f"{interpolate_y_expr('_x', 'y1')} AS _enters",
            f"{interpolate_y_expr('_x + 1', 'y2')} AS _leaves",
        )
        .selectExpr("*", f"{grid_indices_expr(y_min, y_max, 'south')} AS _y")
        .selectExpr(
            *quote_all(columns),
            "_x * _finer AS west",
            "_y * _finer AS south",
            "_finer AS side",
        )
    )
