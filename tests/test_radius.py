from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from catchment.operators import radius
from catchment.operators.clusters import with_clusters
from catchment.operators.radius import (
    approx_aggregate_within_radius,
    pairs_within,
    aggregate_covering_circles,
    aggregate_within_radius,
)
from tests import brute
from tests.support import POINT_SCHEMA, add_row_ids, collect_sorted, table

SPOTS = add_row_ids(brute.make_edge_case_points(np.random.default_rng(1), 800))
RADII = [-1, 0, 2, 900, 5_000, 400_000, 9_000_000, 21_000_000]
CIRCLES = [
    (circle_id, *centre, RADII[circle_id % len(RADII)])
    for circle_id, centre in enumerate(
        brute.make_edge_case_points(np.random.default_rng(2), 136)
    )
]
CIRCLE_SCHEMA = "circle bigint, lon double, lat double, radius_m bigint"
NEIGHBOURS_BY_CIRCLE = {
    circle: brute.nearest(lon, lat, SPOTS, len(SPOTS))
    for circle, lon, lat, _ in CIRCLES
    if brute.has_valid_coordinates(lon, lat)
}


def test_pairs_within_radius_match_brute_force(spark):
    circles = table(spark, CIRCLE_SCHEMA, CIRCLES)
    points = table(spark, POINT_SCHEMA, SPOTS)
    for fixed_radius_m in (None, 3_000):
        pairs = pairs_within(
            circles.drop("radius_m") if fixed_radius_m else circles,
            points,
            fixed_radius_m,
        )
        assert collect_sorted(pairs.select("circle", "distance_m", "id")) == [
            (circle, *neighbour)
            for circle, neighbours in NEIGHBOURS_BY_CIRCLE.items()
            for neighbour in neighbours
            if neighbour[0] <= (fixed_radius_m or CIRCLES[circle][3])
        ]


def test_radius_aggregates_match_brute_force(either, monkeypatch):
    monkeypatch.setattr(radius, "RIM_SPOTS", 150)
    points = table(either, POINT_SCHEMA, SPOTS).selectExpr(
        "*", "nullif(id DIV 50, 0) AS kind"
    )
    totals = aggregate_within_radius(
        table(either, CIRCLE_SCHEMA, CIRCLES),
        points,
        {"ids": "id"},
        distinct={"kinds": "kind"},
    )
    ids_by_circle = {
        c: [n for metres, n in neighbours if metres <= CIRCLES[c][3]]
        for c, neighbours in NEIGHBOURS_BY_CIRCLE.items()
    }
    assert collect_sorted(totals.select("circle", "ids", "kinds")) == [
        (circle, sum(ids), len({n // 50 for n in ids} - {0}))
        for circle, ids in ids_by_circle.items()
    ]


def test_covering_circle_aggregates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(radius, "RIM_SPOTS", 60)
    circles = table(spark, CIRCLE_SCHEMA, CIRCLES)
    points = table(spark, POINT_SCHEMA, SPOTS)
    expected = defaultdict(int)
    for circle, neighbours in NEIGHBOURS_BY_CIRCLE.items():
        for location in {
            SPOTS[n][1:] for metres, n in neighbours if metres <= CIRCLES[circle][3]
        }:
            expected[location] += circle
    totals = aggregate_covering_circles(points, circles, {"circles": "circle"})
    assert {(lon, lat): total for lon, lat, total in totals.collect()} == expected


@pytest.mark.parametrize("radius_m", [9_008_000, 21_000_000])
def test_very_large_radii_need_few_exact_distance_checks(spark, radius_m):
    """The smaller circles cut through the point grid. The larger model residents with no nearby store."""
    grid = spark.range(90_000).selectExpr(
        "80 + id % 300 / 150 AS lon", "id DIV 300 / 150 AS lat"
    )
    circles = table(
        spark, CIRCLE_SCHEMA, [(n, n / 50, 0.0, radius_m) for n in range(10)]
    )
    cells, indexed_points = radius.build_cell_covering(
        circles.selectExpr("*", "11 AS _level"), grid, [11]
    )
    assert (
        cells.where("NOT _whole").join(indexed_points, "_cell").count()
        < 0.2 * 10 * 90_000
    )


def test_approximate_aggregates_differ_only_near_the_boundary(spark):
    circles = table(spark, CIRCLE_SCHEMA, CIRCLES)
    points = table(spark, POINT_SCHEMA, SPOTS)
    totals = collect_sorted(
        approx_aggregate_within_radius(circles, "circle", points, ["id"], 4_000, 300)
    )
    assert [circle for circle, _ in totals] == list(NEIGHBOURS_BY_CIRCLE)
    for circle, total in totals:
        lower_bound, upper_bound = (
            sum(n for metres, n in NEIGHBOURS_BY_CIRCLE[circle] if metres <= limit)
            for limit in (3_700, 4_300)
        )
        assert lower_bound <= total <= upper_bound


def test_clusters_match_brute_force(either):
    rng = np.random.default_rng(4)
    base_points = rng.uniform(0, 0.006, (350, 2)) + (179.997, 0)
    jittered_points = base_points + rng.normal(0, 5e-5, base_points.shape)
    points = [
        ((lon + 180) % 360 - 180, 2 * lat)
        for lon, lat in [*base_points.tolist(), *jittered_points.tolist()]
    ]
    points += [(0.0, 0.0)] * 300 + [(5.0, 0.00045 * step) for step in range(100)]
    lons, lats = np.array(points).T
    edges = np.argwhere(
        brute.metres(lons[:, None], lats[:, None], lons, lats) <= 50
    ).tolist()
    ids_by_cluster = defaultdict(set)
    for row in with_clusters(
        table(either, POINT_SCHEMA, add_row_ids(points + brute.INVALID_COORDINATES)), 50
    ).collect():
        ids_by_cluster[row["cluster"]].add(row["id"])
    assert set(map(frozenset, ids_by_cluster.values())) == brute.pieces(
        range(len(points)), edges
    )
