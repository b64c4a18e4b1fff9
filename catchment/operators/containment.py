"""Point-in-polygon joins, implemented as equi-joins on grid cells.

Each polygon is split into cells sized by its extent and vertex count. Exterior cells are dropped,
interior cells match without a geometry test, and boundary cells keep only the edges needed for
ray casting. The cost per point is therefore no higher for a state than for a block group, and a
large polygon's points are spread over many join keys. Grid levels with little data are broadcast.
The rest use a shuffle join, where adaptive query execution splits skewed cells. Points that match
no cell at those levels are filtered out before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from copy import copy
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from catchment.functions import polygons as shapes
from catchment.functions.sphere import located
from catchment.functions.sql import quote_all, cell_key
from catchment.operators.features import POINT, POLYGON, compute_centroids, require_kind
from catchment.operators.joins import prefilter_by_keys
from catchment.session import BROADCAST_ROWS, repartition_evenly
from catchment.sources.workspace import (
    checkpoint_observing,
    resolve_output_folder,
    save_or_reuse,
)

Boundary = Literal["closed", "half_open"]
_BOUNDARY_PREDICATES = {"closed": shapes.covers, "half_open": shapes.holds}

# A cell at level n is 4 ** n degrees wide, so floating-point division by its width is exact.
_FINEST_LEVEL, _COARSEST_LEVEL = -9, 4


class PolygonIndex:
    """Grid index for point-in-polygon joins. Polygon attribute columns pass through.

    If ``version`` is given, the cells are persisted to the shared folder and reused by later jobs.
    It must uniquely identify these polygons among all those read from the same input files.
    """

    def __init__(self, polygons: DataFrame, version: object = None):
        require_kind(polygons, POLYGON, "The area table")
        self._carried = quote_all(name for name in polygons.columns if name != "rings")
        spark = polygons.sparkSession
        levels = range(_FINEST_LEVEL, _COARSEST_LEVEL + 1)
        sizes_expr = (
            f"sum(if(_level = {level}, 1 + coalesce(array_size(_edges), 0), 0))"
            for level in levels
        )
        sizes_expr = f"array({', '.join(sizes_expr)})"
        if version is None:
            cells, metrics = checkpoint_observing(self._cut(polygons), sizes=sizes_expr)
        else:
            folder = resolve_output_folder(spark, None, lasting_name="cells")
            cache_key = version, polygons.columns, sorted(polygons.inputFiles())
            cells, _ = save_or_reuse(
                spark, folder, cache_key, partial(self._cut, polygons)
            )
            metrics = cells.selectExpr(f"{sizes_expr} AS sizes").first()

        broadcast_budget = BROADCAST_ROWS.of(spark)
        levels_by_join = defaultdict(list)
        for size, level in sorted(
            (size, level) for size, level in zip(metrics["sizes"], levels) if size
        ):
            broadcast_budget -= size
            levels_by_join["broadcast" if broadcast_budget >= 0 else "merge"].append(
                level
            )
        self._cells = cells
        self._levels_by_join = levels_by_join or {"broadcast": [_COARSEST_LEVEL]}

    def _cut(self, polygons: DataFrame) -> DataFrame:
        num_vertices = shapes.vertex_count()
        target_boundary_cells = (
            f"greatest(1, least({num_vertices} / 3, 4 * sqrt({num_vertices})))"
        )
        bbox_half_perimeter = (
            "array_max(r.lon) - array_min(r.lon) + array_max(r.lat) - array_min(r.lat)"
        )
        perimeter = f"aggregate(rings, 0D, (total, r) -> total + 2 * coalesce({bbox_half_perimeter}, 0))"
        ideal_level = f"rint(log(4, {perimeter} / {target_boundary_cells}))"
        level_expr = f"int(least({_COARSEST_LEVEL}, greatest({_FINEST_LEVEL}, {ideal_level}))) AS _level"
        with_level = repartition_evenly(polygons.where(shapes.has_rings())).selectExpr(
            "*", level_expr
        )

        def grid_index_expr(agg_fn: str, axis: str, limit: int) -> str:
            return f"floor(greatest(-{limit}, least({limit}, {agg_fn}(r.{axis}))) / pow(4, _level))"

        # Use one bounding box per ring, since a single box around distant parts is mostly empty.
        with_bboxes = with_level.selectExpr(
            *self._carried,
            "_level",
            "pow(4, _level) AS _size",
            f"{shapes.upward_edges()} AS _outline",
            f"""transform(filter(rings, r -> size(r) > 0), r -> named_struct(
                'west', {grid_index_expr("array_min", "lon", 180)}, 'east', {grid_index_expr("array_max", "lon", 180)},
                'south', {grid_index_expr("array_min", "lat", 90)}, 'north', {grid_index_expr("array_max", "lat", 90)}
            )) AS _boxes""",
        )
        grid_rows = with_bboxes.selectExpr(
            *self._carried,
            "_level",
            "_size",
            """inline(transform(
                array_distinct(flatten(transform(_boxes, b -> sequence(b.south, b.north)))),
                y -> named_struct(
                    '_y', y,
                    '_xs', array_distinct(flatten(transform(
                        filter(_boxes, b -> b.south <= y AND y <= b.north),
                        b -> sequence(b.west, b.east)))),
                    '_band', filter(_outline, e -> e.y2 >= y * _size AND e.y1 < (y + 1) * _size))
            ))""",
        )
        is_ray_candidate = "greatest(e.x1, e.x2) >= x * _size"
        key_expr = cell_key("_level", "_y", "x")
        cells = grid_rows.selectExpr(
            *self._carried,
            "_level",
            "least(array_min(_band.x1), array_min(_band.x2)) AS _west",
            f"""inline(filter(transform(_xs, x -> CASE
                WHEN exists(_band, e -> {is_ray_candidate} AND least(e.x1, e.x2) < (x + 1) * _size)
                THEN named_struct('_cell', {key_expr}, '_edges', filter(_band, e -> {is_ray_candidate}))
                WHEN {shapes.holds("_band", "(x + 0.5D) * _size", "(_y + 0.5D) * _size")}
                THEN named_struct('_cell', {key_expr}, '_edges', NULL)
            END), cell -> cell IS NOT NULL))""",
        )
        return cells.selectExpr(
            "*",
            "greatest(array_max(_edges.x1), array_max(_edges.x2)) AS _east",
            "array_min(_edges.y1) AS _south",
            "array_max(_edges.y2) AS _north",
        )

    def around(self, points: DataFrame) -> PolygonIndex:
        """Return a copy of the index for joining only ``points``, pruning most unmatched cells."""
        levels = [
            level
            for join_levels in self._levels_by_join.values()
            for level in join_levels
        ]
        pruned = copy(self)
        pruned._cells = prefilter_by_keys(
            self._cells, "_cell", _with_probe_keys(points, levels).select("_probe")
        )
        return pruned

    def join(self, points: DataFrame, boundary: Boundary) -> DataFrame:
        """Return one row per point and containing polygon, with the columns of both."""
        matched = self._match(points, boundary, "inner")
        return matched.selectExpr(*quote_all(points.columns), *self._carried)

    def clip(self, points: DataFrame) -> DataFrame:
        """Return the points inside or on the boundary of any polygon.

        A point covered by polygons at different grid levels may be duplicated.
        """
        return self._match(points, "closed", "left_semi").drop("_probe")

    def _match(self, points: DataFrame, boundary: Boundary, how: str) -> DataFrame:
        if boundary not in _BOUNDARY_PREDICATES:
            raise ValueError(
                f"The boundary must be one of {list(_BOUNDARY_PREDICATES)}, not {boundary!r}."
            )
        # The bounding box check is a cheap prefilter that also references lon and lat outside a
        # lambda. Spark 4.1 can otherwise miss them and push the predicate down to the cells side.
        in_bbox = "_west <= lon AND lon <= _east AND _south <= lat AND lat <= _north"
        join_condition = f"_probe = _cell AND (_edges IS NULL OR {in_bbox} AND {_BOUNDARY_PREDICATES[boundary]('_edges')})"
        matches = []
        for strategy, levels in self._levels_by_join.items():
            probes = _with_probe_keys(points, levels)
            cells = self._cells.where(f"_level IN ({', '.join(map(str, levels))})")
            if strategy == "merge":
                probes = prefilter_by_keys(probes, "_probe", cells.select("_cell"))
            matches.append(probes.join(cells.hint(strategy), expr(join_condition), how))
        return reduce(DataFrame.union, matches)


def _with_probe_keys(points: DataFrame, levels: list[int]) -> DataFrame:
    """Explode each valid point into one row per grid level, with its cell key in ``_probe``."""
    probe_keys = ", ".join(
        cell_key(
            str(level), f"floor(lat / {4.0**level}D)", f"floor(lon / {4.0**level}D)"
        )
        for level in levels
    )
    return points.where(located()).selectExpr(
        "*", f"explode(array({probe_keys})) AS _probe"
    )


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, boundary: Boundary
) -> DataFrame:
    """Join each point with valid coordinates to the polygons that contain it.

    A ``closed`` boundary includes points on any ring. ``half_open`` includes only left and bottom
    edges, so polygons that form a tessellation match every point exactly once.
    """
    return PolygonIndex(polygons).join(points, boundary)


def build_aoi_index(polygons: DataFrame, version: object = None) -> PolygonIndex:
    """Index the area of interest covered by ``polygons``. Raise on non-polygon geometry."""
    require_kind(polygons, POLYGON, "The area of interest")
    return PolygonIndex(polygons.select("rings").distinct(), version)


def clip_points(points: DataFrame, id_col: str, aoi: PolygonIndex) -> DataFrame:
    """Return the points in the area of interest, deduplicated by ``id_col``."""
    require_kind(points, POINT, "The table to clip")
    return aoi.clip(points).dropDuplicates([id_col])


def select_by_centre(features: DataFrame, id_col: str, aoi: PolygonIndex) -> DataFrame:
    """Return the features whose centroid is in the area of interest, without clipping them."""
    selected = features.join(
        aoi.clip(compute_centroids(features, id_col)), id_col, "left_semi"
    )
    return selected.selectExpr(*quote_all(features.columns))
