from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from catchment.functions.polygons import signed_area
from catchment.kernels.corners import trace_rings
from catchment.kernels.nesting import nest_rings
from catchment.operators import overlay
from catchment.operators.overlay import erase, measure_union, build_world_mask
from catchment.operators.quadtree import edges_in_tiles
from tests import brute
from tests.support import POINT_SCHEMA, POLYGON_SCHEMA, box, table, vertices

ERASERS = [
    [box(0, 0, 2, 2)],
    [box(1, 1, 3, 3)],
    [box(1, 1, 3, 3)],
    [box(3, 2, 4, 5)],
    [box(5, 0, 12, 7), box(6, 1, 11, 6)[::-1]],
    [box(7, 2, 8, 3)],
    [[(0, 8), (0, 11), (9, 11), (0, 8)]],
    [[(3, 9), (6, 10), (6, 8), (3, 9)]],
    [[(-1, 4), (14, 5.25), (14, 5), (-1, 4)]],
]


@pytest.mark.parametrize("edges_per_tile", [500, 1])
def test_mask_counts_overlaps_once_and_excludes_interior_edges(spark, edges_per_tile):
    mask = build_world_mask(
        table(spark, POLYGON_SCHEMA, enumerate([*ERASERS, None, []])), edges_per_tile
    ).checkpoint()
    area, perimeter = brute.union_measures(ERASERS)
    assert brute.union_measures(ERASERS[:3]) == pytest.approx((7, 12))
    measured = measure_union(mask).first()
    assert (
        float(64_800 - measured["area"]),
        measured["outline"] - 1_080,
    ) == pytest.approx((area, perimeter))
    parts = [vertices(row["rings"]) for row in mask.collect()]
    for point in np.random.default_rng(1).uniform(-2, 15, (300, 2)).tolist():
        is_erased = any(brute.holds(rings, *point) for rings in ERASERS)
        assert sum(brute.holds(part, *point) for part in parts) == (not is_erased)


def test_rounding_at_tile_borders_does_not_increase_perimeter(spark):
    rng = np.random.default_rng(2)
    angles = rng.uniform(0, 6, (60, 1)) - np.array([0, 2, 4, 0])
    coords = rng.uniform(0, 0.1, (60, 1, 2)) + 0.01 * np.stack(
        [np.cos(angles), np.sin(angles)], 2
    )
    triangles = [[list(map(tuple, ring))] for ring in (coords + (-149, 39)).tolist()]
    mask = build_world_mask(
        table(spark, POLYGON_SCHEMA, enumerate(triangles)), edges_per_tile=1
    )
    measured = measure_union(mask.checkpoint()).first()
    actual = float(64_800 - measured["area"]), measured["outline"] - 1_080
    assert actual == pytest.approx(brute.union_measures(triangles), rel=1e-8)


def test_erase_clips_preserves_or_removes_subjects(cramped):
    subjects = {
        "cut": [box(-1, -1, 13, 12), box(4.5, 3, 7.5, 4)[::-1]],
        "also cut": [[(1, 0), (2, 10), (10, 3), (1, 0)]],
        "touching": [box(-3, 0, 0, 2)],
        "in a hole": [[(9, 1), (9, 3), (11, 1), (9, 1)]],
        "gone": [box(1, 1, 2, 3)],
    }
    polygons = table(
        cramped,
        POLYGON_SCHEMA.replace("area bigint", "area string"),
        [*subjects.items(), ("no", None)],
    )
    difference = erase(
        polygons,
        "area",
        table(cramped, POLYGON_SCHEMA, enumerate(ERASERS)),
        edges_per_tile=2,
    )
    parts = difference.selectExpr("*", signed_area()).collect()
    assert {name for name, _, _ in parts} == set(subjects) - {"gone"}
    for name, rings in subjects.items():
        expected_area = (
            brute.union_measures([rings, *ERASERS])[0]
            - brute.union_measures(ERASERS)[0]
        )
        assert sum(
            area for subject, _, area in parts if subject == name
        ) == pytest.approx(expected_area, abs=1e-9)
    for name in ("touching", "in a hole"):
        assert [vertices(rings) for subject, rings, _ in parts if subject == name] == [
            subjects[name]
        ]


def collect_polygons(df) -> list:
    return sorted((name, vertices(rings)) for name, rings in df.collect())


def test_erase_keeps_parts_intact_with_holes_and_splits_at_touch_points(either):
    def make_hole(*bounds) -> list[tuple]:
        return box(*bounds)[::-1]

    triangle = [(0, 10), (1, 11), (1, 9), (0, 10)]
    hollow_boxes = [
        [box(2, 2, 18, 18), make_hole(4, 4, 16, 16)],
        [box(6, 6, 14, 14), make_hole(8, 8, 12, 12)],
    ]
    sliver_erasers = [
        [box(5, 5, 5.00001, 5.00001)],
        [box(40.00001, 0, 41, 1)],
        [box(40, 0.00001, 41, 1)],
    ]
    erasers = [
        [triangle],
        *hollow_boxes,
        *sliver_erasers,
        [box(30, 0, 31, 1)],
        [box(31, 1, 32, 2)],
    ]
    # Notch one subject so that its ring exceeds the per-task vertex limit of the `cramped` session.
    erasers += [[box(x, 31, x + 1, 33)] for x in range(1, 30, 2)]
    subjects = [
        [box(0, 0, 20, 20)],
        [box(30, 0, 32, 2)],
        [box(40, 0, 41, 1)],
        [box(0, 30, 31, 32)],
    ]
    tables = (
        table(either, POLYGON_SCHEMA, enumerate(polygons))
        for polygons in (subjects, erasers)
    )
    *actual, (_, (notched_ring,)) = collect_polygons(
        erase(next(tables), "area", next(tables), 4, min_area=1e-9)
    )
    exterior = [(0, 0), (0, 10), *box(0, 0, 20, 20)[1:]]
    assert actual == [
        (0, [exterior, triangle[::-1], make_hole(2, 2, 18, 18)]),
        (0, [box(4, 4, 16, 16), make_hole(6, 6, 14, 14)]),
        (0, [box(8, 8, 12, 12)]),
        (1, [box(30, 1, 31, 2)]),
        (1, [box(31, 0, 32, 1)]),
    ]
    assert len(notched_ring) == 5 + 4 * 15 and brute.union_measures(
        [[notched_ring]]
    ) == pytest.approx((47, 96))


def nested(rings: list[tuple[str, list]], min_area: float) -> list:
    vertex_rows = []
    for subject, ring in rings:
        offset = len(vertex_rows)
        num_vertices = len(ring) - 1
        for i, (lon, lat) in enumerate(ring[:-1]):
            links = {"corner": offset + i, "next": offset + (i + 1) % num_vertices}
            vertex_rows.append({"subject": subject, "lon": lon, "lat": lat, **links})
    parts = nest_rings(
        trace_rings(pa.Table.from_pylist(vertex_rows), min_area), min_area
    )
    return sorted((row["subject"], vertices(row["rings"])) for row in parts.to_pylist())


def test_holes_are_assigned_to_the_enclosing_ring_of_the_same_subject():
    l_shape = [(0, 0), (0, 12), (1, 12), (1, 1), (12, 1), (12, 0), (0, 0)]
    exterior = box(2, 2, 12, 12)
    large_hole = box(4, 4, 10, 10)[::-1]
    small_hole = box(2.5, 9, 3.5, 11)[::-1]
    island = box(5, 5, 9, 9)
    other_ring = box(3, 3, 11, 11)
    sliver = [box(20, 0, 22, 2), box(20.01, 0.01, 21.99, 1.99)[::-1]]
    rings = [
        ("b", other_ring),
        *(
            ("a", ring)
            for ring in (large_hole, island, l_shape, small_hole, exterior, *sliver)
        ),
    ]
    assert nested(rings, 1) == [
        ("a", [l_shape]),
        ("a", [exterior, small_hole, large_hole]),
        ("a", [island]),
        ("b", [other_ring]),
    ]
    assert nested(rings, 1_000) == []


def test_erase_handles_many_identical_subjects_across_lanes(spark):
    subjects = table(spark, POLYGON_SCHEMA, enumerate([[box(0, 0, 4, 4)]] * 40))
    parts = erase(
        subjects, "area", table(spark, POLYGON_SCHEMA, [(0, [box(1, -1, 5, 5)])]), 8
    )
    assert collect_polygons(parts) == [
        (subject_id, [box(0, 0, 1, 4)]) for subject_id in range(40)
    ]


def test_large_mask_is_split_into_strips_without_increasing_perimeter(
    spark, monkeypatch
):
    monkeypatch.setattr(overlay, "MASK_VERTICES", 15)
    mask = build_world_mask(
        table(spark, POLYGON_SCHEMA, enumerate(ERASERS))
    ).checkpoint()
    area, perimeter = measure_union(mask).first()
    assert mask.select("mask_id").distinct().count() == 4
    assert (float(64_800 - area), perimeter - 1_080) == pytest.approx(
        brute.union_measures(ERASERS)
    )


def test_tiles_respect_the_edge_limit_under_multiscale_skew(spark):
    edges = spark.range(9_000).selectExpr(
        "id",
        "pow(1000, -(id % 3)) AS spot",
        "7 + spot * rand(1) AS x1",
        "3 + spot * rand(2) AS y1",
    )
    edges = edges.selectExpr(
        "id", "x1", "y1", "x1 + spot / 100 AS x2", "y1 + spot / 150 AS y2"
    )
    tiled_edges, num_copies = edges_in_tiles(edges, 100)
    starts_in_tile = (
        "x1 BETWEEN west AND west + side AND y1 BETWEEN south AND south + side"
    )
    assert tiled_edges.where(starts_in_tile).count() == 9_000 and num_copies < 15_000
    assert (
        tiled_edges.groupBy("west", "south", "side")
        .count()
        .where("count > 100")
        .isEmpty()
    )


def test_mask_rejects_non_polygon_input(spark):
    with pytest.raises(ValueError, match="has Point"):
        build_world_mask(table(spark, POINT_SCHEMA, []))
