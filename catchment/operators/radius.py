"""Radius joins and aggregations by great-circle distance, implemented as equi-joins on grid cells.

Cells are roughly square everywhere: rows have a fixed height, and fewer columns towards the poles.
Columns wrap at the antimeridian. Each circle uses a grid level matched to its radius, so it
intersects a bounded number of cells. Distances are integer metres, and radii are inclusive.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from catchment.functions.sphere import (
    DISTANCE_UPPER_BOUND_M,
    EARTH_RADIUS_M,
    arc_degrees,
    distance_m,
    longitude_half_width,
    located,
)
from catchment.functions.sql import quote_all, cell_key, compute_once, quoted
from catchment.operators.joins import semi_join, lookup_join
from catchment.session import broadcast_if_small
from catchment.sources.workspace import checkpoint, checkpoint_observing

# A cell of level n is 4 ** n metres high.
_FINEST_LEVEL, _COARSEST_LEVEL = 1, 11
_METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
# Maximum cells per radius. Aggregations use smaller cells, so that many are fully contained.
_PAIRING_CELLS, _TOTALLING_CELLS = 2, 8

# A cell on a circle's boundary is split into 16 subcells while it has more points than this.
RIM_SPOTS = 1_024

_CIRCLE_COLUMNS = ["lon", "lat", "radius_m"]
_WITHIN_RADIUS = f"_whole OR {distance_m('_lon', '_lat', 'lon', 'lat')} <= radius_m"


def _row(lat: str, height: str) -> str:
    return f"floor(({lat} + 90) / {height})"


def _column_count_expr(row: str, height: str) -> str:
    return f"greatest(1, floor(360 * cos(radians(({row} + 0.5D) * {height} - 90)) / {height}))"


def _column_index_expr(lon: str, columns: str) -> str:
    return f"floor(({lon} + 180) / 360 * {columns})"


def _height(level: str) -> str:
    return f"(pow(4, {level}) / {_METRES_PER_DEGREE}D)"


def _assign_cells(points: DataFrame, levels: Sequence[int] | None) -> DataFrame:
    """Assign each point a ``_cell`` at each of ``levels``, or at its own ``_level`` if None."""
    if levels is not None:
        levels_sql = ", ".join(map(str, levels or [_COARSEST_LEVEL]))
        points = points.selectExpr("*", f"explode(array({levels_sql})) AS _level")
    row = _row("lat", "_tall")
    cell = cell_key(
        "_level", row, f"pmod({_column_index_expr('lon', '_across')}, _across)"
    )
    return (
        points.selectExpr("*", f"{_height('_level')} AS _tall")
        .selectExpr("*", f"{_column_count_expr(row, '_tall')} AS _across")
        .selectExpr("* EXCEPT (_level)", compute_once(_cell=cell))
    )


def _grid_level_expr(cells_per_radius: int) -> str:
    ideal_level = f"ceil(log(4, radius_m / {cells_per_radius}))"
    return f"int(least({_COARSEST_LEVEL}, greatest({_FINEST_LEVEL}, {ideal_level}))) AS _level"


def _assign_levels(
    circles: DataFrame, radii: Sequence[int] | None, cells_per_radius: int
) -> tuple[DataFrame, list[int]]:
    """Return the circles with ``radius_m`` and ``_level`` columns, and the grid levels in use."""
    circles = circles.where(located())
    if radii is None:
        circles = circles.selectExpr("*", _grid_level_expr(cells_per_radius))
        circles, metrics = checkpoint_observing(circles, levels="collect_set(_level)")
        return circles, sorted(metrics["levels"])
    ideal_levels = (
        math.ceil(math.log(max(1, radius) / cells_per_radius, 4)) for radius in radii
    )
    levels = [min(_COARSEST_LEVEL, max(_FINEST_LEVEL, level)) for level in ideal_levels]
    structs = ", ".join(
        f"struct({radius}, {level})" for radius, level in zip(radii, levels)
    )
    circles = circles.selectExpr("*", f"inline(array({structs})) AS (radius_m, _level)")
    return circles, sorted(set(levels))


def _explode_circle_cells(circles: DataFrame) -> DataFrame:
    """Explode each circle into its bounding-box cells, renaming the centre to _lon and _lat."""
    south = _row("greatest(-90, _lat - _arc)", "_height")
    north = _row("least(90, _lat + _arc)", "_height")
    west = _column_index_expr("_lon - _half", "_columns")
    east = _column_index_expr("_lon + _half", "_columns")
    return (
        circles.where("radius_m >= 0")
        .withColumnsRenamed({"lon": "_lon", "lat": "_lat"})
        .selectExpr(
            "*",
            f"{arc_degrees('radius_m + 1')} AS _arc",
            f"{_height('_level')} AS _height",
        )
        .selectExpr("*", f"{longitude_half_width('_lat', '_arc')} AS _half")
        .selectExpr("*", f"explode(sequence({south}, {north})) AS _y")
        .selectExpr("*", f"{_column_count_expr('_y', '_height')} AS _columns")
        .selectExpr(
            "*",
            f"explode(sequence({west}, least({east}, {west} + _columns - 1))) AS _x",
        )
        .selectExpr("*", f"{cell_key('_level', '_y', 'pmod(_x, _columns)')} AS _cell")
    )


def pairs_within(
    centres: DataFrame,
    points: DataFrame,
    radius_m: int | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each centre to the points within ``radius_m``, or within its own ``radius_m`` column.

    The result has the points' columns, the centres' other columns and ``distance_m``. The ``on``
    columns are additional join keys. ``points`` may be a streaming DataFrame.
    """
    centre_columns = [
        name for name in centres.columns if name not in ("lon", "lat", *on)
    ]
    circles, levels = _assign_levels(
        centres, None if radius_m is None else [radius_m], _PAIRING_CELLS
    )
    return (
        _assign_cells(points.where(located()), levels)
        .join(_explode_circle_cells(circles), ["_cell", *on])
        .where("abs(lat - _lat) <= _arc")
        .selectExpr(
            "*", compute_once(distance_m=distance_m("_lon", "_lat", "lon", "lat"))
        )
        .where("distance_m <= radius_m")
        .selectExpr(*quote_all([*points.columns, *centre_columns]), "distance_m")
    )


class SmallPointIndex:
    """A spatial index over a small point set, for testing which of many circles contain a point.

    The points are expanded to their surrounding cells at every grid level. Each circle then looks
    up a single cell, and is not shuffled unless the index is too large to broadcast.
    """

    def __init__(self, points: DataFrame):
        locations = points.where(located()).select("lon", "lat").distinct()
        levels = range(_FINEST_LEVEL, _COARSEST_LEVEL + 1)
        radii = [
            *(_PAIRING_CELLS * 4**level + 1 for level in levels[:-1]),
            DISTANCE_UPPER_BOUND_M,
        ]
        structs = ", ".join(
            f"struct({radius}, {level})" for radius, level in zip(radii, levels)
        )
        circles = locations.selectExpr(
            "*", f"inline(array({structs})) AS (radius_m, _level)"
        )
        cells = _explode_circle_cells(circles).selectExpr(
            "_cell AS _near", "_lon", "_lat"
        )
        cells, metrics = checkpoint_observing(cells)
        self._cells = broadcast_if_small(cells, metrics["rows"])

    def split(self, circles: DataFrame) -> list[DataFrame]:
        """Split the circles into those with an indexed point within ``radius_m``, and the rest."""
        level = f"if({located()}, _level, NULL)"
        probes = circles.selectExpr("*", _grid_level_expr(_PAIRING_CELLS))
        probes = _assign_cells(probes.withColumn("_level", F.expr(level)), None)
        condition = (
            f"_cell = _near AND {distance_m('_lon', '_lat', 'lon', 'lat')} <= radius_m"
        )
        return [
            probes.join(self._cells, F.expr(condition), how).selectExpr(
                *quote_all(circles.columns)
            )
            for how in ("left_semi", "left_anti")
        ]


def aggregate_within_radius(
    centres: DataFrame,
    points: DataFrame,
    measures: Mapping[str, str],
    radii: Sequence[int] | None = None,
    distinct: Mapping[str, str] | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the points around each located centre, without materialising every pair.

    Each centre has one circle per value in ``radii``, or one of its own ``radius_m``. Each circle
    gets the sum of every expression in ``measures`` and the distinct count of every column in
    ``distinct``, all 0 if it is empty. The ``on`` columns are additional join keys.
    Fully contained cells contribute pre-aggregated totals; only boundary cells need a
    per-point distance check.
    """
    distinct = distinct or {}
    group_keys = [*on, *distinct.values()]
    names = quote_all(measures)
    circle_keys = [*_CIRCLE_COLUMNS, *on]
    sums = [F.expr(f"sum({name}) AS {name}") for name in names]
    circles, levels = _assign_levels(centres, radii, _TOTALLING_CELLS)

    locations = (
        points.where(located())
        .groupBy("lon", "lat", *group_keys)
        .agg(
            *(
                F.expr(f"sum({expr}) AS {quoted(name)}")
                for name, expr in measures.items()
            )
        )
    )
    cells, locations = build_cell_covering(
        circles.select(*circle_keys, "_level").distinct(), locations, levels
    )
    cell_totals = (
        locations.groupBy("_cell", *group_keys)
        .agg(*sums)
        .selectExpr("*", "true AS _whole")
    )
    candidates = locations.selectExpr("*", "false AS _whole").unionByName(
        cell_totals, allowMissingColumns=True
    )
    totals = (
        cells.join(candidates, ["_cell", "_whole", *on])
        .where(_WITHIN_RADIUS)
        .groupBy(F.expr("_lon AS lon"), F.expr("_lat AS lat"), "radius_m", *on)
        .agg(
            *sums,
            *(count_distinct(column).alias(name) for name, column in distinct.items()),
        )
    )
    return lookup_join(circles, totals, circle_keys).selectExpr(
        *quote_all(name for name in circles.columns if name != "_level"),
        *(f"coalesce({name}, 0) AS {name}" for name in [*names, *quote_all(distinct)]),
    )


def aggregate_covering_circles(
    points: DataFrame, circles: DataFrame, measures: Mapping[str, str]
) -> DataFrame:
    """For each distinct covered point, sum ``measures`` over the circles that contain it.

    Measures are pre-aggregated per fully contained cell, and each point sums its cells' totals.
    This avoids materialising every circle-point pair, even if every circle contains every point.
    """
    names = quote_all(measures)
    sums = [F.expr(f"sum({name}) AS {name}") for name in names]
    measure_exprs = (f"{expr} AS {quoted(name)}" for name, expr in measures.items())
    circles, levels = _assign_levels(
        circles.selectExpr(*_CIRCLE_COLUMNS, *measure_exprs), None, _PAIRING_CELLS
    )
    cells, points = build_cell_covering(
        circles, points.where(located()).select("lon", "lat").distinct(), levels
    )
    boundary_keys = (
        F.expr(f"if(_whole, NULL, {name}) AS {name}")
        for name in ("_lon", "_lat", "radius_m")
    )
    cell_totals = (
        semi_join(cells, points, ["_cell"])
        .groupBy("_cell", "_whole", *boundary_keys)
        .agg(*sums)
    )
    return (
        cell_totals.join(points, "_cell")
        .where(_WITHIN_RADIUS)
        .groupBy("lon", "lat")
        .agg(*sums)
    )


def build_cell_covering(
    circles: DataFrame, points: DataFrame, levels: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return non-overlapping cells covering each circle, and the points once per cell size.

    Dense boundary cells are subdivided level by level, so a circle of any size needs distance
    checks only for the few points close to its boundary.
    """
    # Each circle explodes into roughly a hundred cells, which Spark's size estimate ignores.
    circles, metrics = checkpoint_observing(
        circles, cells="coalesce(sum(pow(2 * radius_m / pow(4, _level) + 2, 2)), 0)"
    )
    cells = _classify_cells(_explode_circle_cells(circles))
    points = _assign_cells(points, levels)
    leaf_cell_dfs = []
    point_dfs = [points]
    cell_count = metrics["cells"]
    for _ in range(max(levels, default=0)):
        counts = points.groupBy("_cell").count().where(f"count > {RIM_SPOTS}")
        dense_cells, metrics = checkpoint_observing(
            counts.selectExpr("_cell", "false AS _whole")
        )
        if not metrics["rows"]:
            break
        dense_cells = broadcast_if_small(dense_cells, metrics["rows"])
        leaf_cell_dfs.append(cells.join(dense_cells, ["_cell", "_whole"], "left_anti"))
        to_split = cells.join(dense_cells, ["_cell", "_whole"], "left_semi")
        to_split, metrics = checkpoint_observing(
            to_split.drop("_gap", "_spread", "_whole")
        )
        cells = _classify_cells(_subdivide_cells(to_split))
        cell_count = cell_count + 16 * metrics["rows"]
        points = checkpoint(_assign_subcells(semi_join(points, to_split, ["_cell"])))
        point_dfs.append(points)
    cells = reduce(DataFrame.unionByName, leaf_cell_dfs, cells)
    return broadcast_if_small(cells, cell_count), reduce(
        DataFrame.unionByName, point_dfs
    )


def _subdivide_cells(cells: DataFrame) -> DataFrame:
    subcell_exprs = {
        "_y": "4 * _y + _part DIV 4",
        "_x": "4 * _x + _part % 4",
        "_height": "_height / 4",
        "_columns": "4 * _columns",
        "_cell": "xxhash64(_cell, _part)",
    }
    return (
        cells.selectExpr("*", "explode(sequence(0L, 15L)) AS _part")
        .withColumns({name: F.expr(expr) for name, expr in subcell_exprs.items()})
        .where("_y * _height <= 180")
        .drop("_part")
    )


def _assign_subcells(points: DataFrame) -> DataFrame:
    subcell_index = f"4 * pmod({_row('lat', '_tall')}, 4) + pmod({_column_index_expr('lon', '_across')}, 4)"
    refined = points.withColumns(
        {"_tall": F.expr("_tall / 4"), "_across": F.expr("4 * _across")}
    )
    return refined.withColumn("_cell", F.expr(f"xxhash64(_cell, {subcell_index})"))


def _classify_cells(cells: DataFrame) -> DataFrame:
    """Keep cells that may intersect their circle; ``_whole`` flags those guaranteed inside it."""
    south = "(_y * _height - 90)"
    north = "least(90, (_y + 1) * _height - 90)"
    max_cos_lat = f"cos(radians(greatest(0, {south}, -{north})))"
    cell_centre = ("(_x + 0.5D) * 360 / _columns - 180", f"({south} + {north}) / 2")
    half_diagonal = (
        f"hypot(_height, {max_cos_lat} * 360 / _columns) / 2 * {_METRES_PER_DEGREE}D"
    )
    return (
        cells.selectExpr(
            "*",
            compute_once(
                _gap=distance_m("_lon", "_lat", *cell_centre), _spread=half_diagonal
            ),
        )
        .where("_gap - _spread - 1 <= radius_m")
        .selectExpr("*", "_gap + _spread + 1 <= radius_m AS _whole")
    )


def approx_aggregate_within_radius(
    centres: DataFrame,
    key: str,
    points: DataFrame,
    columns: Sequence[str],
    radius_m: int,
    error_m: int,
) -> DataFrame:
    """Approximate the sums of ``columns`` over large circles, at a cost independent of density.

    Points nearer than ``radius_m - error_m`` always count, and none beyond ``radius_m + error_m``
    does. Points are pre-aggregated into cells sized by the error bound, with prefix sums along
    each grid row, so a circle needs one range sum for each row that it spans.
    """
    if not 2 < error_m <= radius_m:
        raise ValueError("The error must be more than 2 metres and at most the radius.")
    # A point is at most half a cell's diagonal from its cell's centre.
    side_m = (error_m - 2) * math.sqrt(2)
    height = f"{side_m / _METRES_PER_DEGREE}D"
    south = f"(_y * {height} - 90)"
    north = f"least(90, (_y + 1) * {height} - 90)"
    max_cos_lat = f"cos(radians(greatest(0, {south}, -{north})))"
    column_count = f"greatest(1, ceil(360 * {max_cos_lat} / {height})) AS _columns"
    block_size = 2 * math.ceil(2 * radius_m / side_m)

    cells = (
        points.where(located())
        .selectExpr("lon", *columns, f"{_row('lat', height)} AS _y")
        .selectExpr("*", column_count)
        .groupBy(
            "_y",
            F.expr(f"pmod({_column_index_expr('lon', '_columns')}, _columns) AS _x"),
        )
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns))
        .selectExpr("*", f"_x DIV {block_size} AS _run")
    )
    # Prefix sums reset every ``block_size`` cells; empty cells in a block are forward-filled.
    window = "OVER (PARTITION BY _y, _run ORDER BY _x)"
    prefix_sums = cells.selectExpr(
        "_y",
        f"sequence(_x, coalesce(lead(_x) {window}, (_run + 1) * {block_size}) - 1) AS _xs",
        *(f"sum({name}) {window} AS {name}" for name in columns),
    ).selectExpr("_y", "explode(_xs) AS _x", *columns)

    arc = arc_degrees(str(radius_m))
    mid_lat = f"radians(({south} + {north}) / 2)"
    cos_half = (
        f"(cos(radians({arc})) - sin(radians(lat)) * sin({mid_lat}))"
        f" / (cos(radians(lat)) * cos({mid_lat}))"
    )
    row_bounds = _row(f"greatest(-90, lat - {arc})", height), _row(
        f"least(90, lat + {arc})", height
    )
    centres = centres.where(located())
    spans = (
        centres.selectExpr(
            key,
            "lon",
            "lat",
            f"explode(sequence({row_bounds[0]}, {row_bounds[1]})) AS _y",
        )
        .selectExpr(
            "*",
            column_count,
            compute_once(_half=f"degrees(acos(greatest(-1, {cos_half})))"),
        )
        .where("NOT isnan(_half)")
        .selectExpr(
            key,
            "_y",
            "_columns",
            "ceil((lon - _half + 180) / 360 * _columns - 0.5D) AS _west",
            "floor((lon + _half + 180) / 360 * _columns - 0.5D) AS _east",
        )
        .selectExpr("*", "explode(array(-_columns, 0, _columns)) AS _turn")
        .selectExpr(
            key,
            "_y",
            "greatest(0, _west + _turn) AS _from",
            "least(_columns - 1, least(_east, _west + _columns - 1) + _turn) AS _to",
        )
        .where("_from <= _to")
        .selectExpr(
            "*",
            f"explode(sequence(_from DIV {block_size}, _to DIV {block_size})) AS _run",
        )
    )
    lookups = spans.selectExpr(
        key,
        "_y",
        f"stack(2, least(_to, (_run + 1) * {block_size} - 1), 1,"
        f" if(_from > _run * {block_size}, _from - 1, NULL), -1) AS (_x, _sign)",
    )
    totals = (
        lookups.join(prefix_sums, ["_y", "_x"])
        .groupBy(key)
        .agg(*(F.expr(f"sum(_sign * {name}) AS {name}") for name in columns))
    )
    return (
        centres.select(key)
        .join(totals, key, "left")
        .selectExpr(key, *(f"coalesce({name}, 0) AS {name}" for name in columns))
    )
