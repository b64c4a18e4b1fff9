from __future__ import annotations

import numpy as np
import pytest

from catchment.operators.nearest import EligibilityRange, with_nearest
from catchment.operators.ranking import (
    nearest_to_columns,
    columns_to_nearest,
    exact_integer_percentile,
)
from catchment.operators.tiling import Tiling
from catchment.session import BROADCAST_ROWS, TILE_ROWS
from tests import brute
from tests.support import POINT_SCHEMA, add_row_ids, collect_sorted, table

PLACES = add_row_ids(brute.make_edge_case_points(np.random.default_rng(1), 800))
TARGETS = add_row_ids(brute.make_edge_case_points(np.random.default_rng(2), 400))[::-1]


def collect_nearest(df) -> list[list[tuple]]:
    return [
        [tuple(entry) for entry in nearest]
        for _, nearest in collect_sorted(df.select("id", "nearest"))
    ]


def test_nearest_matches_brute_force(either):
    result = with_nearest(
        table(either, POINT_SCHEMA, PLACES),
        table(either, POINT_SCHEMA, TARGETS),
        "id",
        6,
    )
    assert collect_nearest(result) == [
        brute.nearest(lon, lat, TARGETS, 6) for _, lon, lat in PLACES
    ]


def test_nearest_is_restricted_to_the_same_group(either):
    def add_brand(rows):
        return [
            (*row, [2**62, 2**62, 2**62 + 1, row[0], None][row[0] % 5]) for row in rows
        ]

    places = add_brand(PLACES)
    targets = add_brand(TARGETS)
    schema = f"{POINT_SCHEMA}, brand bigint"
    result = with_nearest(
        table(either, schema, places),
        table(either, schema, targets),
        "id",
        3,
        eligible=EligibilityRange.same("brand"),
    )
    assert collect_nearest(result) == [
        brute.nearest(
            lon, lat, [t for t in targets if brand is not None and t[3] == brand], 3
        )
        for _, lon, lat, brand in places
    ]


def test_targets_are_eligible_only_within_their_validity_interval(either):
    places = [(*row, row[0] % 120) for row in PLACES]
    targets = [(*row, row[0] % 100, row[0] % 100 + row[0] % 7 - 1) for row in TARGETS]
    result = with_nearest(
        table(either, f"{POINT_SCHEMA}, day int", places).selectExpr(
            "*", "timestamp_seconds(day) AS at"
        ),
        table(either, f"{POINT_SCHEMA}, since int, until int", targets),
        "id",
        2,
        eligible=EligibilityRange("unix_seconds(at)", "since", "until"),
    )
    assert collect_nearest(result) == [
        brute.nearest(lon, lat, [t for t in targets if t[3] <= day <= t[4]], 2)
        for _, lon, lat, day in places
    ]


def test_approximate_search_across_tiles_stays_within_tolerance(cramped):
    places = table(cramped, POINT_SCHEMA, PLACES)
    targets = table(cramped, POINT_SCHEMA, TARGETS)
    result = collect_nearest(
        with_nearest(places, targets, "id", 4, tolerance=(0.5, 500))
    )
    for (_, lon, lat), approx in zip(PLACES, result, strict=True):
        exact = brute.nearest(lon, lat, TARGETS, 4)
        assert set(approx) <= set(brute.nearest(lon, lat, TARGETS, len(TARGETS)))
        assert all(
            actual[0] <= 1.5 * best[0] + 500
            for actual, best in zip(approx, exact, strict=True)
        )


def test_missing_ranks_are_null_and_string_ids_break_ties(spark):
    stores = table(
        spark,
        "id string, lon double, lat double",
        [("9", 179.0, 0.0), ("010", -179.0, 0.0)],
    )
    origin = table(spark, POINT_SCHEMA, [(1, 180.0, 0.0)])
    fields = {
        "distance_m": "distance_m",
        "dest": "id",
    }
    wide = with_nearest(origin, stores, "id", 3).selectExpr(
        "id", *nearest_to_columns(3, fields)
    )
    assert collect_sorted(wide) == [(1, 111_195, "010", 111_195, "9", None, None)]
    assert collect_nearest(wide.selectExpr("id", columns_to_nearest(3, fields))) == [
        [(111_195, "010"), (111_195, "9")]
    ]
    assert collect_nearest(with_nearest(origin, stores.limit(0), "id", 3)) == [[]]


@pytest.mark.parametrize("k", [0, -1, 1.5, True])
def test_k_must_be_a_positive_integer(spark, k):
    with pytest.raises(ValueError, match="positive integer"):
        with_nearest(
            table(spark, POINT_SCHEMA, []), table(spark, POINT_SCHEMA, []), "id", k
        )


@pytest.mark.parametrize("tile_rows", [2_000, 100])
def test_tiles_are_balanced_on_skewed_data(spark, tile_rows):
    scale_expr = "if(id < 7000, 1e-6, 1)"
    points = spark.range(21_000).selectExpr(
        f"sin(id) * {scale_expr} AS x", f"cos(id * id) * {scale_expr} AS y"
    )
    tiling = Tiling(points, ["x", "y"], 21_000, tile_rows)
    tile_sizes = dict(
        tiling.assign(points, ["x", "y"]).groupBy("_tile").count().collect()
    )
    assert sorted(tile_sizes) == list(range(tiling.count))
    assert max(tile_sizes.values()) < 2 * tile_rows


def test_percentiles_are_exact_across_buckets(spark):
    rng = np.random.default_rng(3)
    groups = [
        [5],
        [7] * 10,
        list(range(0, 100_000, 10_000)),
        rng.integers(0, 50_000, 999).tolist(),
    ]
    df = table(
        spark,
        "g int, v bigint",
        [(g, v) for g, values in enumerate(groups) for v in values],
    )
    assert collect_sorted(exact_integer_percentile(df, "g", "v", 70)) == [
        (g, len(values), sorted(values)[-(-7 * len(values) // 10) - 1])
        for g, values in enumerate(groups)
    ]


def test_cross_tile_search_shuffles_only_boundary_targets(spark, event_log):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, 1_000)
    session.conf.set(TILE_ROWS.key, 2_500)
    grid = session.range(10_000).selectExpr(
        "id", "id % 100 / 1e2 AS lon", "id DIV 100 / 1e2 AS lat"
    )
    result = with_nearest(grid.where("id % 37 = 0"), grid, "id", 5)
    with event_log() as tasks:
        neighbours_by_place = dict(result.select("id", "nearest.id").collect())
    for place_id, neighbour_ids in neighbours_by_place.items():
        if 0 < place_id % 100 < 99 and 100 < place_id < 9_900:
            assert sorted(neighbour_ids) == [
                place_id + offset for offset in (-100, -1, 0, 1, 100)
            ]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 2_500
    )
