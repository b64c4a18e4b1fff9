"""Distributed polygon difference, and the inverse mask of an area of interest.

Polygons are decomposed into weighted edges, so that duplicates add up and shared borders cancel,
and the edges are partitioned into quadtree tiles. A point-in-polygon join finds the polygons that
contain each tile's corner, so each tile computes its output vertices independently, regardless of
polygon size. Edges are never split: a window function along each line links each vertex to the
next, even across tiles, to form rings. The task that traces a subject polygon also assigns holes
to their exterior rings; subjects too large for one task use a second join instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from catchment.functions import polygons as shapes
from catchment.functions.sql import nested_literal, quoted
from catchment.kernels.corners import corners_in_tile, trace_rings
from catchment.kernels.nesting import nest_rings
from catchment.operators.containment import PolygonIndex
from catchment.operators.features import POLYGON, polygon_edges, require_kind
from catchment.operators.joins import lookup_join
from catchment.operators.network import connected_components
from catchment.operators.quadtree import TILE_COLUMNS, edges_in_tiles
from catchment.session import TILE_ROWS, run_concurrently, task_count
from catchment.sources.workspace import checkpoint_observing

WORLD_AREA = 360 * 180
EDGES_PER_TILE = 4_096
# Square degrees, about a square millimetre.
MIN_AREA = 1e-16
# Approximate vertex limit per polygon, enforced by splitting the mask into strips.
MASK_VERTICES = 200_000

_CORNER_FIELDS = (
    "lon double, lat double, lon_rest double, lat_rest double,"
    " arrives binary, arrival_way bigint, leaves binary, leaving_way bigint"
)
_RING_FIELDS = (
    "ring array<struct<lon: double, lat: double>>, area double, lon double, lat double"
)
_PIECE_FIELDS = f"rings {shapes.RINGS_TYPE}"


def erase(
    polygons: DataFrame,
    id_col: str,
    erase_polygons: DataFrame,
    edges_per_tile: int = EDGES_PER_TILE,
    min_area: float = MIN_AREA,
) -> DataFrame:
    """Subtract ``erase_polygons``, returning ``id_col`` and ``rings`` for each connected part.

    Each part is a clockwise exterior ring followed by its holes. Parts that touch only at points
    are separate, and no ring touches itself. Below ``min_area``, parts are dropped and holes are
    filled. Polygons sharing an id are unioned. Input rings must use the standard winding order.
    """
    require_kind(polygons, POLYGON, "A table to erase from")
    require_kind(erase_polygons, POLYGON, "A table of erasers")
    subjects = polygons.selectExpr(f"{quoted(id_col)} AS subject", "rings").dropna()
    layers = subjects.union(
        erase_polygons.select("rings").distinct().selectExpr("NULL", "rings")
    )
    (edges, edge_count), index = run_concurrently(
        polygons.sparkSession,
        [
            partial(edges_in_tiles, _weighted_edges(layers), edges_per_tile),
            partial(PolygonIndex, layers),
        ],
    )
    vertices = (
        _salt_dense_tiles(
            edges.unionByName(_corner_depths(edges, index), True), edges_per_tile
        )
        .repartition(
            task_count(polygons.sparkSession, edge_count), *TILE_COLUMNS, "lane"
        )
        .groupBy(*TILE_COLUMNS, "lane")
        .applyInArrow(corners_in_tile, _schema_with_subject(edges, _CORNER_FIELDS))
    )
    return _pieces(vertices, min_area).toDF(id_col, "rings")


def _schema_with_subject(df: DataFrame, fields: str) -> StructType:
    return StructType([df.schema["subject"], *StructType.fromDDL(fields)])


def _weighted_edges(layers: DataFrame) -> DataFrame:
    """Orient edges northward or due east, weighted by the net polygon count on their right."""
    return (
        polygon_edges(layers, ["subject"])
        .selectExpr(
            "subject",
            "stack(2, x1, y1, x2, y2, 1, x2, y2, x1, y1, -1) AS (x1, y1, x2, y2, entered)",
        )
        .where("y1 < y2 OR y1 = y2 AND x1 < x2")
        .groupBy("subject", "x1", "y1", "x2", "y2")
        .agg(expr("sum(entered) AS weight"))
        .where("weight != 0")
    )


def _corner_depths(edges: DataFrame, index: PolygonIndex) -> DataFrame:
    tile_corners = (
        edges.select(*TILE_COLUMNS)
        .distinct()
        .selectExpr("*", "west AS lon", "south AS lat")
    )
    matches = index.join(tile_corners, "half_open")
    return matches.groupBy(*TILE_COLUMNS, "subject").agg(expr("count(*) AS weight"))


def _salt_dense_tiles(rows: DataFrame, edges_per_tile: int) -> DataFrame:
    """Salt dense tiles by subject, replicating the tile's erase-polygon rows to every salt."""
    num_salts = expr(f"ceil(count(subject) / {4 * edges_per_tile}) AS lanes")
    dense_tiles = rows.groupBy(*TILE_COLUMNS).agg(num_salts).where("lanes > 1")
    salts_expr = "if(subject IS NULL, sequence(0, lanes - 1), array(pmod(xxhash64(subject), lanes)))"
    with_salt_counts = lookup_join(rows, dense_tiles, TILE_COLUMNS).fillna({"lanes": 1})
    return with_salt_counts.selectExpr(*rows.columns, f"explode({salts_expr}) AS lane")


def _pieces(vertices: DataFrame, min_area: float) -> DataFrame:
    """Link vertices into polygon parts, grouping by subject, or by ring if a subject is too large."""
    spark = vertices.sparkSession
    with_ids = vertices.selectExpr("*", "monotonically_increasing_id() AS corner")
    vertices, metrics = checkpoint_observing(with_ids)
    endpoints_expr = """stack(2, arrives, arrival_way, false, leaves, leaving_way, true)
        AS (line, way, leaving)"""
    line_window = """PARTITION BY subject, line, way
        ORDER BY way * lat, way * lat_rest, way * lon, way * lon_rest, leaving"""
    linked_vertices = (
        vertices.selectExpr("*", endpoints_expr)
        .selectExpr(
            "*", f"lead(if(leaving, NULL, corner)) OVER ({line_window}) AS next"
        )
        .where("leaving")
        .selectExpr(
            "subject", "corner", "next", "lon", "lat", "xxhash64(subject) AS root"
        )
    )
    max_rows = TILE_ROWS.of(spark)
    num_tasks = task_count(spark, metrics["rows"])
    trace = partial(trace_rings, min_area=min_area)
    if (
        metrics["rows"] > max_rows
        and vertices.groupBy("subject").count().where(f"count > {max_rows}").head()
    ):
        linked_vertices, _ = checkpoint_observing(linked_vertices.drop("root"))
        links = linked_vertices.selectExpr("corner AS a", "coalesce(next, corner) AS b")
        roots = connected_components(
            links.repartitionByRange(metrics["rows"] // (8 * max_rows) + 1, "a")
        )
        ring_vertices = linked_vertices.join(
            roots.withColumnRenamed("node", "corner"), "corner"
        )
        return _attach_holes(
            _apply_by_root(ring_vertices, num_tasks, trace, _RING_FIELDS), min_area
        )
    return _apply_by_root(
        linked_vertices,
        num_tasks,
        lambda batch: nest_rings(trace(batch), min_area),
        _PIECE_FIELDS,
    )


def _apply_by_root(
    linked_vertices: DataFrame, num_tasks: int, kernel: Callable, fields: str
) -> DataFrame:
    """Apply ``kernel`` to roughly tile-sized batches of vertices, partitioned by ``root``."""
    return (
        linked_vertices.selectExpr(
            "*", f"int(pmod(xxhash64(root), {num_tasks})) AS task"
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            lambda batch: kernel(batch), _schema_with_subject(linked_vertices, fields)
        )
    )


def _attach_holes(rings: DataFrame, min_area: float) -> DataFrame:
    """Assign holes as ``nest_rings`` does, but using joins, for subjects too large for one task."""
    with_ids = rings.selectExpr("*", "monotonically_increasing_id() AS piece")
    rings, metrics = checkpoint_observing(with_ids, holes="count_if(area < 0)")
    exteriors = rings.where("area > 0")
    holes = rings.where("area < 0")
    if not metrics["holes"]:
        return exteriors.selectExpr("subject", "array(ring) AS rings")
    exterior_polygons = exteriors.selectExpr(
        "subject AS of", "piece", "area AS size", "array(ring) AS rings"
    )
    hole_parents = (
        PolygonIndex(exterior_polygons)
        .join(
            holes.selectExpr("subject", "piece AS hole", "area", "lon", "lat"), "closed"
        )
        .where("subject = of AND size >= -area")
        .groupBy("hole")
        .agg(expr("min_by(piece, size) AS piece"))
    )
    holes_by_part = (
        hole_parents.join(holes.withColumnRenamed("piece", "hole"), "hole")
        .groupBy("piece")
        .agg(expr("sort_array(collect_list(ring)) AS holes"), expr("sum(area) AS lost"))
    )
    return (
        exteriors.join(holes_by_part, "piece", "left")
        .where(f"area + coalesce(lost, 0) >= {min_area}D")
        .selectExpr("subject", "array_prepend(coalesce(holes, array()), ring) AS rings")
    )


def build_world_strips(
    spark: SparkSession, meridians: Sequence[float] = ()
) -> DataFrame:
    """Split the WGS84 extent at ``meridians`` into strips with a 1-based ``mask_id`` and ``rings``."""
    strips = [
        [
            [
                {"lon": x, "lat": y}
                for x, y in ((w, -90), (w, 90), (e, 90), (e, -90), (w, -90))
            ]
        ]
        for w, e in pairwise(sorted({-180, *meridians, 180}))
    ]
    strips_literal = nested_literal(strips, f"array<{shapes.RINGS_TYPE}>")
    strip_ids = spark.range(len(strips), numPartitions=1)
    return strip_ids.selectExpr("id + 1 AS mask_id", f"{strips_literal}[id] AS rings")


def build_world_mask(aoi: DataFrame, edges_per_tile: int = EDGES_PER_TILE) -> DataFrame:
    """Return the world extent minus the area of interest, as non-overlapping polygons.

    The mask is split into strips only if it would otherwise have too many vertices for one row.
    """
    require_kind(aoi, POLYGON, "The area of interest")
    vertices = aoi.selectExpr("explode(flatten(rings).lon) AS lon").where(
        "abs(lon) < 180"
    )
    num_strips = vertices.count() // MASK_VERTICES + 1
    probabilities = [i / num_strips for i in range(1, num_strips)]
    meridians = (
        vertices.approxQuantile("lon", probabilities, 0.1 / num_strips)
        if probabilities
        else []
    )
    return erase(
        build_world_strips(aoi.sparkSession, meridians), "mask_id", aoi, edges_per_tile
    )


def measure_union(parts: DataFrame) -> DataFrame:
    """Return one row with the ``area`` and perimeter (``outline``) of the union of ``parts``.

    As in the mask, parts may share only horizontal or vertical edges, traversed in opposite
    directions. A running sum along each such line cancels the shared edges, leaving the perimeter.
    """
    edges = polygon_edges(parts)
    diagonal_lengths = edges.where("x1 != x2 AND y1 != y2").selectExpr(
        "0D", "hypot(x2 - x1, y2 - y1)"
    )
    line_window = "OVER (PARTITION BY level, line ORDER BY position)"
    axis_aligned_lengths = (
        edges.where("x1 = x2 OR y1 = y2")
        .selectExpr(
            "y1 = y2 AS level",
            "if(y1 = y2, y1, x1) AS line",
            "stack(2, if(y1 = y2, x1, y1), 1, if(y1 = y2, x2, y2), -1) AS (position, step)",
        )
        .groupBy("level", "line", "position")
        .agg(expr("sum(step) AS step"))
        .where("step != 0")
        .selectExpr(
            "0D",
            f"abs(sum(step) {line_window}) * (lead(position) {line_window} - position)",
        )
    )
    rings = parts.selectExpr("explode(rings) AS ring")
    ring_areas = rings.selectExpr(
        f"{shapes.signed_area('array(ring)')} AS area", "0D AS outline"
    )
    # Sum areas as decimals: doubles would lose tiny areas when added to very large ones.
    return (
        ring_areas.union(diagonal_lengths)
        .union(axis_aligned_lengths)
        .selectExpr(
            "coalesce(sum(cast(area AS decimal(28, 20))), 0) AS area",
            "coalesce(sum(outline), 0) AS outline",
        )
    )
