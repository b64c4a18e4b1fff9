"""Single-linkage clustering of points with a distance threshold."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.sphere import to_cartesian, located
from catchment.functions.sql import quote_all
from catchment.operators.joins import lookup_join
from catchment.operators.nearest import EligibilityRange, with_nearest
from catchment.operators.network import connected_components
from catchment.operators.radius import pairs_within
from catchment.sources.workspace import checkpoint

# Below this distance, grid cube ids no longer fit in 64 bits.
MIN_LINK_M = 11
_AXES = ("_x", "_y", "_z")


def with_clusters(points: DataFrame, link_m: int) -> DataFrame:
    """Add a ``cluster`` id shared by valid points connected by links of at most ``link_m`` metres.

    To avoid a pairwise join, points are bucketed into cubes small enough that all points in a cube
    are linked. Cubes are then compared by a representative point and their bounding boxes. Any
    ambiguous pairs are resolved with a nearest-neighbour search in the other cube.
    """
    if link_m < MIN_LINK_M:
        raise ValueError(f"The link distance must be at least {MIN_LINK_M} metres.")
    cube_size_m = link_m / math.sqrt(3)
    cube_id_expr = " + ".join(
        f"shiftleft(floor({axis} / {cube_size_m}D), {21 * i})"
        for i, axis in enumerate(_AXES)
    )
    bucketed = checkpoint(
        points.where(located())
        .selectExpr(
            "*", *(f"{expr} AS {axis}" for expr, axis in zip(to_cartesian(), _AXES))
        )
        .selectExpr("*", f"{cube_id_expr} AS _cube")
    )
    cubes = bucketed.groupBy("_cube").agg(
        *(F.expr(f"any_value({axis}) AS {axis}") for axis in ("lon", "lat")),
        *(
            F.expr(f"{agg_fn}({axis}) AS {agg_fn}{axis}")
            for axis in _AXES
            for agg_fn in ("min", "max")
        ),
    )
    pairs = checkpoint(_find_neighbouring_cubes(checkpoint(cubes), link_m))

    ambiguous_pairs = pairs.where("NOT linked")
    cube_points = bucketed.select("_cube", "lon", "lat")
    probes = (
        cube_points.join(ambiguous_pairs, F.expr("_cube = a"))
        .select("a", "b", "lon", "lat")
        .distinct()
    )
    targets = cube_points.join(
        ambiguous_pairs, F.expr("_cube = b"), "left_semi"
    ).selectExpr("*", "_cube AS b")
    nearest_matches = with_nearest(
        probes, targets, "_cube", 1, eligible=EligibilityRange.same("b")
    )
    confirmed_pairs = nearest_matches.where(f"get(nearest, 0).distance_m <= {link_m}")

    links = (
        pairs.where("linked").select("a", "b").union(confirmed_pairs.select("a", "b"))
    )
    # Partition by spatial slice, since cubes in the same slice tend to be linked.
    partitioned_links = links.selectExpr("*", "shiftright(a, 50) AS slice").hint(
        "rebalance", "slice"
    )
    components = connected_components(partitioned_links).withColumnRenamed(
        "node", "_cube"
    )
    return lookup_join(bucketed, components, ["_cube"]).selectExpr(
        *quote_all(points.columns), "coalesce(root, _cube) AS cluster"
    )


def _find_neighbouring_cubes(cubes: DataFrame, link_m: int) -> DataFrame:
    """Return cube pairs (``a``, ``b``) whose bounding boxes are within ``link_m``.

    ``linked`` is true if their representative points are also within that distance.
    """
    bbox_cols = [name for name in cubes.columns if name.startswith(("min", "max"))]
    a, b = (
        cubes.selectExpr(
            f"_cube AS {side}",
            "lon",
            "lat",
            *(f"{name} AS {side}_{name}" for name in bbox_cols),
        )
        for side in "ab"
    )
    squared_bbox_distance = " + ".join(
        f"pow(greatest(0, a_min{axis} - b_max{axis}, b_min{axis} - a_max{axis}), 2)"
        for axis in _AXES
    )
    return (
        pairs_within(a, b, 3 * link_m + 1)
        .where(f"a < b AND {squared_bbox_distance} <= pow({link_m} + 0.501D, 2)")
        .selectExpr("a", "b", f"distance_m <= {link_m} AS linked")
    )
