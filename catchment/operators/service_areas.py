"""Drive-time service areas and resident aggregates for each store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, concat, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from catchment.functions.polygons import RINGS_TYPE
from catchment.functions.sphere import (
    EARTH_RADIUS_M,
    arc_degrees,
    distance_m,
    longitude_half_width,
    located,
)
from catchment.functions.sql import quote_all
from catchment.kernels.arrays import rebatch
from catchment.kernels.outlines import VoronoiCells, outer_sides, outline
from catchment.operators.enrich import Variable, summarise
from catchment.operators.joins import semi_join, lookup_join
from catchment.operators.nearest import PointIndex
from catchment.operators.routing import RoadNetwork
from catchment.session import MAX_PASSES, NotConverged, repartition_evenly, task_count
from catchment.sources.workspace import checkpoint, checkpoint_observing, write_scratch

_INITIAL_NEIGHBOURS = 16
_CELL_BATCH_SIZE = 1_024
_AREAS_PER_TASK = 2_048
_CORNERS_SCHEMA = "corners array<struct<lon: double, lat: double>>"
_SIDES_SCHEMA = "node bigint, neighbour bigint, open boolean, x1 double, y1 double, x2 double, y2 double"


def aggregate_by_drive_time(
    stores: DataFrame,
    store_id_col: str,
    points: DataFrame,
    variables: Sequence[Variable],
    network: RoadNetwork,
    limits_s: Sequence[int],
) -> DataFrame:
    """For each store with valid coordinates, sum the points that can reach it within each ``limit_s``.

    Points are pre-aggregated by road node, so they are never joined to stores. Node totals are
    aggregated in the task that searches their tile, so node-store pairs are never shuffled.
    """
    stores = checkpoint(
        network.snap(stores.where(located()).select(store_id_col, "lon", "lat"))
    )
    node_totals = summarise(
        network.snap(points.where(located())), ["tile", "node"], variables
    )
    value_cols = [variable.name for variable in variables]
    bounds = np.unique(limits_s)
    schema = node_totals.selectExpr(
        "bigint(node) AS dest", "0L AS time_s", *quote_all(value_cols)
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def sum_by_time_band(labels: pa.Table, nodes: pa.Table) -> pa.Table:
        band_limits = bounds[np.searchsorted(bounds, labels["time_s"].to_numpy())]
        reached = labels.select(["node", "dest"]).append_column(
            "time_s", pa.array(band_limits)
        )
        bands = reached.join(nodes, "node", join_type="inner", use_threads=False)
        bands = bands.group_by(["dest", "time_s"], use_threads=False)
        band_totals = bands.aggregate([(name, "sum") for name in value_cols])
        return band_totals.rename_columns(arrow_schema.names).cast(arrow_schema)

    limits_expr = f"explode(array({', '.join(map(str, limits_s))})) AS limit_s"
    within_limit = (
        network.within(stores, max(limits_s))
        .digest(node_totals, sum_by_time_band, schema)
        .selectExpr("*", limits_expr)
        .where("time_s <= limit_s")
    )
    store_limits = stores.selectExpr(store_id_col, "node AS dest", limits_expr)
    totals = [Variable(variable.name) for variable in variables]
    return summarise(
        within_limit, ["dest", "limit_s"], totals, groups=store_limits
    ).drop("dest")


def drive_time_areas(
    stores: DataFrame,
    store_id_col: str,
    network: RoadNetwork,
    limit_s: int,
    off_road_m: int,
) -> DataFrame:
    """Return each store's drive-time area as ``rings``, with its reachable ``node_count``.

    Stores without valid coordinates are skipped. As with drive times, a place belongs to the area
    if its nearest road node reaches the store within the limit. The area is therefore the union of
    those nodes' Voronoi cells, and may have holes and disjoint parts. Cells at the edge of the
    network would be unbounded; they stop ``off_road_m`` from their node, and the area is then
    flagged as ``clipped``. Only cell edges between a reachable node and one that is unreachable or
    in another tile are collected for a store.
    """
    valid_stores = stores.where(located()).select(store_id_col, "lon", "lat")
    stores, metrics = checkpoint_observing(network.snap(valid_stores))
    search = network.within(stores, limit_s)
    cell_edges = build_voronoi_cells(
        network.nodes, search.reached.toDF("node_id"), off_road_m
    )
    node_tiles = network.nodes.selectExpr("node_id AS node", "tile")
    count_schema = "dest bigint, node_count bigint"
    boundary_parts = search.digest(
        cell_edges.join(node_tiles.hint("merge"), "node"),
        outer_sides,
        f"{count_schema}, sides array<struct<{_SIDES_SCHEMA}>>",
    )
    num_partitions = max(
        task_count(stores.sparkSession), metrics["rows"] // _AREAS_PER_TASK
    )
    by_store = boundary_parts.repartition(num_partitions, "dest").groupBy("dest")
    areas = by_store.applyInArrow(
        lambda group: outline(group),
        f"{count_schema}, clipped boolean, rings {RINGS_TYPE}",
    )
    return lookup_join(
        stores.selectExpr(store_id_col, "node AS dest"), areas, ["dest"], "inner"
    ).select(store_id_col, "node_count", "clipped", "rings")


def build_voronoi_cells(
    nodes: DataFrame, target_nodes: DataFrame, radius_m: int
) -> DataFrame:
    """Return the edges of each target ``node_id``'s Voronoi cell, clipped to ``radius_m``.

    A cell is first clipped against the node's nearest neighbours. It is final once no other node is
    as close to one of its vertices; until then, each iteration adds such nodes as neighbours. Cells
    are split at the antimeridian.
    """
    sites = checkpoint(nodes.groupBy("lon", "lat").agg(expr("min(node_id) AS node_id")))
    index = PointIndex(sites, "node_id", _INITIAL_NEIGHBOURS, carry=["lon", "lat"])
    crosses_antimeridian = f"abs(lon) + {longitude_half_width('lat', arc_degrees(f'2 * {radius_m}'))} >= 180"
    cells = index.attach(
        repartition_evenly(semi_join(sites, target_nodes, ["node_id"]))
    ).selectExpr(
        "node_id",
        "lon",
        "lat",
        "filter(nearest, other -> other.node_id != node_id) AS neighbours",
        "array_max(nearest.distance_m) / 2 - 2 AS certain_m",
        f"explode(if({crosses_antimeridian}, array(-1, 1), array(0))) AS side",
    )

    def map_cells(
        df: DataFrame, method: Callable[[VoronoiCells], pa.Table], schema: str
    ) -> DataFrame:
        def process_batches(batches):
            for chunk in rebatch(batches, _CELL_BATCH_SIZE):
                for start in range(0, len(chunk), _CELL_BATCH_SIZE):
                    batch = chunk.slice(start, _CELL_BATCH_SIZE)
                    yield from method(
                        VoronoiCells(batch, radius_m / EARTH_RADIUS_M)
                    ).to_batches()

        return df.mapInArrow(process_batches, schema)

    vertex_distance = f"{distance_m('lon', 'lat', 'corner.lon', 'corner.lat')} AS own_m"
    is_new_neighbour = (
        "other.distance_m <= own_m + 1 AND NOT array_contains(known, other.node_id)"
    )
    finished = []
    for _ in range(MAX_PASSES.of(nodes.sparkSession)):
        cells, _ = write_scratch(cells)
        vertices = (
            map_cells(
                cells,
                VoronoiCells.corners,
                f"{cells.schema.toDDL()}, {_CORNERS_SCHEMA}",
            )
            .selectExpr("*", "array_append(neighbours.node_id, node_id) AS known")
            .selectExpr("* EXCEPT (neighbours, corners)", "explode(corners) AS corner")
            .selectExpr(
                "node_id", "side", "known", "certain_m", vertex_distance, "corner.*"
            )
            .where("own_m > certain_m")
        )
        new_neighbours, metrics = checkpoint_observing(
            index.attach(vertices)
            .selectExpr(
                "*",
                f"explode(slice(filter(nearest, other -> {is_new_neighbour}), 1, 3)) AS other",
            )
            .groupBy("node_id", "side")
            .agg(
                collect_set(col("other").withField("distance_m", lit(0))).alias("added")
            )
        )
        finished.append(cells.join(new_neighbours, ["node_id", "side"], "left_anti"))
        if not metrics["rows"]:
            return map_cells(
                reduce(DataFrame.union, finished), VoronoiCells.sides, _SIDES_SCHEMA
            )
        cells = cells.join(new_neighbours, ["node_id", "side"])
        cells = cells.withColumn("neighbours", concat("neighbours", "added")).drop(
            "added"
        )
    raise NotConverged("The cells of some road nodes were still shrinking.")
