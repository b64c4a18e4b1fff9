from __future__ import annotations

import numpy as np
import pytest

from catchment.functions.polygons import orient_rings
from catchment.operators.containment import (
    PolygonIndex,
    build_aoi_index,
    clip_points,
    points_in_polygons,
    select_by_centre,
)
from catchment.operators.features import measure_polygons, filter_by_geo_level
from catchment.session import BROADCAST_ROWS
from tests import brute
from tests.support import (
    POINT_SCHEMA,
    POLYGON_SCHEMA,
    box,
    add_row_ids,
    collect_sorted,
    table,
    vertices,
)

POLYGON_WITH_HOLE = [box(0, 0, 10, 10), box(4, 4, 6, 6)[::-1]]


def make_star_ring(num_vertices: int) -> list[tuple]:
    """Build a clockwise star, snapped to a grid so points can lie exactly on its vertices and edges."""
    angles = -np.linspace(0, 2 * np.pi, num_vertices, endpoint=False)
    radii = np.random.default_rng(1).uniform(5, 7, num_vertices)
    directions = np.column_stack([np.cos(angles), np.sin(angles)])
    ring = np.rint(directions * radii[:, None] * 1024) / 1024 + 5
    return [*map(tuple, ring.tolist()), tuple(ring[0].tolist())]


@pytest.mark.parametrize("broadcast_rows", [0, 500, 10**6])
def test_spatial_join_matches_brute_force(spark, broadcast_rows):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, broadcast_rows)
    polygons = [
        POLYGON_WITH_HOLE,
        [box(4, 4, 6, 6)],
        [make_star_ring(200)],
        [[(0, 0), (0, 8), (8, 8), (0, 0)]],
        [[(0, 0), (8, 8), (8, 0), (0, 0)]],
        [box(-180, -46, -179.5, -45), box(179.5, -46, 180, -45)],
        [box(-180, -90, 180, 90)],
        [box(1, 1, 1 + 2**-30, 1 + 2**-30)],
        [],
        None,
    ]
    star = np.array(polygons[2][0])
    points = [(x / 2, y / 2) for x in range(-5, 26) for y in range(-5, 26)]
    points += map(tuple, [*star.tolist(), *((star[1:] + star[:-1]) / 2).tolist()])
    points += [
        (180.0, -45.5),
        (-180.0, -45.5),
        (0.0, -45.5),
        (7.0, 90.0),
        *brute.INVALID_COORDINATES,
    ]
    index = PolygonIndex(table(session, POLYGON_SCHEMA, enumerate(polygons)))
    for boundary, contains in (("closed", brute.covers), ("half_open", brute.holds)):
        joined = index.join(table(session, POINT_SCHEMA, add_row_ids(points)), boundary)
        assert collect_sorted(joined.select("id", "area")) == [
            (point_id, area_id)
            for point_id, point in enumerate(points)
            for area_id, rings in enumerate(polygons)
            if brute.has_valid_coordinates(*point) and contains(rings, *point)
        ]


def test_null_polygon_matches_no_points(spark):
    points = table(spark, POINT_SCHEMA, [(1, 0.0, 0.0)])
    polygons = table(spark, POLYGON_SCHEMA, [(1, None)])
    assert points_in_polygons(points, polygons, "closed").collect() == []


def test_aoi_selection_deduplicates_features_and_preserves_geometry(spark):
    aoi = build_aoi_index(
        table(
            spark,
            POLYGON_SCHEMA,
            enumerate([POLYGON_WITH_HOLE, POLYGON_WITH_HOLE, [box(1, 1, 1.1, 1.1)]]),
        )
    )
    points = [
        (1, 1.0, 1.0),
        (1, 1.0, 1.0),
        (2, 4.0, 5.0),
        (3, 5.0, 5.0),
        (4, 11.0, 5.0),
    ]
    assert (
        collect_sorted(clip_points(table(spark, POINT_SCHEMA, points), "id", aoi))
        == points[1:3]
    )
    areas = table(
        spark, POLYGON_SCHEMA, enumerate([[box(7, 0, 13, 4)], [box(9, 0, 13, 4)], None])
    )
    (selected,) = select_by_centre(areas, "area", aoi).collect()
    assert vertices(selected["rings"]) == [box(7, 0, 13, 4)]


def test_rejects_wrong_geometry_type_and_unknown_geo_level(spark):
    points = table(spark, POINT_SCHEMA, [])
    with pytest.raises(ValueError, match="needs Polygon geometry but has Point"):
        build_aoi_index(points)
    with pytest.raises(ValueError, match="Unknown geography level 'tract'"):
        filter_by_geo_level(points, "tract")


def test_persisted_index_is_reused_until_version_changes(spark):
    def count_matches(west: int, version: str) -> int:
        index = PolygonIndex(
            table(spark, POLYGON_SCHEMA, [(1, [box(west, 0, west + 1, 1)])]), version
        )
        return index.join(table(spark, POINT_SCHEMA, [(1, 0.5, 0.5)]), "closed").count()

    assert [
        count_matches(0, "first"),
        count_matches(5, "first"),
        count_matches(5, "moved"),
    ] == [1, 1, 0]


def test_measure_polygons_subtracts_holes_and_handles_degenerate_geometry(spark):
    collinear = [[(0, 0), (3, 0), (6, 0), (0, 0)]]
    polygons = table(
        spark,
        POLYGON_SCHEMA,
        enumerate([[box(1, 1, 2, 2)[::-1], box(0, 0, 4, 4)], collinear, [], None]),
    )
    assert collect_sorted(measure_polygons(polygons, "area")) == [
        pytest.approx((0, 61 / 30, 61 / 30, 15, 20, 0, 0, 4, 4)),
        (1, 3, 0, 0, 12, 0, 0, 6, 0),
        (2, *[None] * 8),
        (3, *[None] * 8),
    ]


def test_rings_are_oriented_by_nesting_depth(spark):
    rings = [box(0, 0, 9, 9)[::-1], box(1, 1, 8, 8), box(2, 2, 7, 7)]
    oriented = (
        table(spark, POLYGON_SCHEMA, [(1, rings)]).selectExpr(orient_rings()).first()[0]
    )
    assert vertices(oriented) == [
        box(0, 0, 9, 9),
        box(1, 1, 8, 8)[::-1],
        box(2, 2, 7, 7),
    ]
