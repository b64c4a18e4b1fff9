"""Polygon intersection joins that avoid comparing whole geometries.

Two polygons intersect if their boundaries meet, which is tested on their edges per tile, or if
one contains a whole ring of the other, which is tested with a single vertex of that ring.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from catchment.functions.polygons import upward_edges
from catchment.functions.sql import quoted
from catchment.operators.containment import PolygonIndex
from catchment.operators.quadtree import TILE_COLUMNS, edges_in_tiles
from catchment.session import run_concurrently

EDGES_PER_TILE = 256


def find_intersecting_polygons(
    left: DataFrame,
    left_id: str,
    right: DataFrame,
    right_id: str,
    edges_per_tile: int = EDGES_PER_TILE,
) -> DataFrame:
    """Return the distinct id pairs whose polygons overlap or touch. Ids need not be unique.

    Every ring counts as part of its polygon, but the interior of a hole does not.
    """
    left = left.selectExpr(f"{quoted(left_id)} AS _left", "rings")
    right = right.selectExpr(f"{quoted(right_id)} AS _right", "rings")
    left_edges, right_edges = (
        df.selectExpr(df.columns[0], f"inline({upward_edges()})")
        for df in (left, right)
    )
    # Deduplicating one side is enough to avoid a many-to-many join on duplicate edges.
    edges = left_edges.distinct().unionByName(right_edges, allowMissingColumns=True)
    left_index, right_index, (tiled_edges, _) = run_concurrently(
        left.sparkSession,
        [
            partial(PolygonIndex, left),
            partial(PolygonIndex, right),
            partial(edges_in_tiles, edges, edges_per_tile),
        ],
    )
    tiled_edges = tiled_edges.withColumn("edge", struct("x1", "y1", "x2", "y2"))
    a, b = (
        tiled_edges.where(f"{id_col} IS NOT NULL").selectExpr(
            *TILE_COLUMNS, id_col, f"edge AS {alias}"
        )
        for id_col, alias in (("_left", "a"), ("_right", "b"))
    )
    pairs = (
        a.join(b, TILE_COLUMNS).where(_edges_intersect_expr()).select("_left", "_right")
    )
    for index, polygons in ((left_index, right), (right_index, left)):
        first_vertices = polygons.select(
            "*", expr("inline(transform(rings, ring -> get(ring, 0)))")
        )
        contained = index.around(first_vertices).join(
            first_vertices.drop("rings"), "closed"
        )
        pairs = pairs.union(contained.select("_left", "_right"))
    return pairs.dropna().distinct().toDF(left_id, right_id)


def _edges_intersect_expr() -> str:
    """Return a SQL predicate for whether the upward edges ``a`` and ``b`` intersect.

    Their bounding boxes must intersect, and neither edge may lie strictly on one side of the other.
    """
    conditions = []
    for edge, other in ("ab", "ba"):
        conditions.append(f"{edge}.y1 <= {other}.y2")
        conditions.append(
            f"least({edge}.x1, {edge}.x2) <= greatest({other}.x1, {other}.x2)"
        )
    for edge, other in ("ab", "ba"):
        orientations = (
            f"signum(({edge}.x2 - {edge}.x1) * ({other}.y{endpoint} - {edge}.y1)"
            f" - ({edge}.y2 - {edge}.y1) * ({other}.x{endpoint} - {edge}.x1))"
            for endpoint in (1, 2)
        )
        conditions.append(f"{' * '.join(orientations)} <= 0")
    return " AND ".join(conditions)
