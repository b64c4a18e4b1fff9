from __future__ import annotations

import numpy as np

from catchment.operators import tiling
from catchment.operators.nearest import PointIndex
from catchment.operators.tiling import Tiling
from catchment.sources.workspace import TableCache
from tests import brute
from tests.support import POINT_SCHEMA, add_row_ids, collect_sorted, table


def test_two_level_tiling_balances_skewed_points_across_thousands_of_tiles(spark):
    points = spark.range(0, 600_000, 1, 8).selectExpr(
        "pow(rand(1), 6) AS x", "pow(rand(2), 6) + id % 2 AS y"
    )
    tile_counts = (
        Tiling(points, "xy", 600_000, 200).assign(points, "xy").groupBy("_tile").count()
    )
    min_tile_id, max_tile_id, num_tiles, max_tile_size = tile_counts.selectExpr(
        "min(_tile)", "max(_tile)", "count(*)", "max(count)"
    ).first()
    assert (min_tile_id, max_tile_id, num_tiles) == (
        0,
        2_999,
        3_000,
    ) and max_tile_size < 600


def test_cached_two_level_index_matches_brute_force(cramped, tmp_path, monkeypatch):
    monkeypatch.setattr(tiling, "CUTS_PER_LEVEL", 2)
    rng = np.random.default_rng(3)
    points, targets = (
        add_row_ids(brute.make_edge_case_points(rng, count)) for count in (60, 400)
    )

    def load_or_build_index(rows, version: int) -> PointIndex:
        cache = TableCache(cramped, str(tmp_path), version)
        return PointIndex(table(cramped, POINT_SCHEMA, rows), "id", 3, shelf=cache)

    def find_nearest(index: PointIndex) -> list:
        results = collect_sorted(
            index.attach(table(cramped, POINT_SCHEMA, points)).select("id", "nearest")
        )
        return [list(map(tuple, neighbours)) for _, neighbours in results]

    load_or_build_index(targets, 1)
    assert {"cuts_0", "cuts_1"} <= {path.name for path in tmp_path.iterdir()}
    assert find_nearest(load_or_build_index([], 1)) == [
        brute.nearest(*point[1:], targets, 3) for point in points
    ]
    assert not any(find_nearest(load_or_build_index([], 2)))
