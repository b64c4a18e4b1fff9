from __future__ import annotations

import numpy as np
import pytest

from catchment.operators.siting import (
    count_captured_residents,
    greedy_cover,
    find_most_similar,
)
from tests import brute
from tests.support import POINT_SCHEMA, collect_sorted, table


def test_greedy_cover_matches_brute_force_with_small_shortlist(spark):
    rng = np.random.default_rng(2)
    points = [(i, i / 1000, 0.0, int(rng.integers(0, 3))) for i in range(60)]
    sites = [
        (region, site, int(rng.integers(0, 60)) / 1000, 0.0)
        for region, count in (("large", 25), ("small", 2))
        for site in range(count)
    ]
    expected = []
    for region in ("large", "small"):
        coverage = {
            site: {
                point_id
                for distance_m, point_id in brute.nearest(lon, lat, points, 60)
                if distance_m <= 500
            }
            for site_region, site, lon, lat in sites
            if site_region == region
        }
        covered = set()
        for pick_no in range(1, 5):
            neg_gain, site = min(
                (-sum(points[n][3] for n in coverage[s] - covered), s) for s in coverage
            )
            covered |= coverage[site]
            expected += [(region, pick_no, site, -neg_gain)] if neg_gain else []
    demand = table(spark, f"{POINT_SCHEMA}, weight bigint", points).selectExpr(
        "*", "explode(array('large', 'small', 'without sites')) AS region"
    )
    candidates = table(
        spark, "region string, site bigint, lon double, lat double", sites
    )
    assert (
        collect_sorted(greedy_cover(candidates, demand, 500, 4, shortlist=5))
        == expected
    )


def test_site_captures_residents_only_when_strictly_nearest(spark):
    residents = table(
        spark,
        "lon double, lat double, population bigint",
        [(0.0, 0.0, 1), (0.5, 0.0, 10), (0.5, 0.0, None)],
    )
    sites = table(
        spark,
        "site_id bigint, lon double, lat double",
        [(1, 0.25, 0.0), (2, 0.25, 0.0), (3, 1.0, 0.0)],
    )
    stores = table(spark, POINT_SCHEMA, [(1, -1.0, 0.0)])
    competitors = table(spark, POINT_SCHEMA, [(1, 1.0, 0.0)])
    assert collect_sorted(
        count_captured_residents(sites, residents, stores, competitors)
    ) == [
        (1, 3, 1, 10),
        (2, 3, 1, 10),
        (3, 0, 0, 0),
    ]
    empty_df = table(spark, POINT_SCHEMA, [])
    assert collect_sorted(
        count_captured_residents(sites, residents, empty_df, empty_df)
    ) == [(n, 3, 0, 11) for n in (1, 2, 3)]


def test_similarity_ignores_constant_features(spark):
    stores = table(
        spark,
        "store int, a double, b double",
        [
            (3, 0.0, 0.1),
            (2, 6.0, 0.1 + 2e-17),
            (1, 3.0, None),
        ],
    )
    sites = table(
        spark,
        "site int, a double, b double",
        [(1, 3.0, 9.0), (2, 1.0, 9.0), (3, None, 9.0)],
    )
    similar = find_most_similar(sites, stores, "store", ["a", "b"], 5).select(
        "site", "dest_rank", "store", "gap"
    )
    assert collect_sorted(similar) == [
        (1, 1, 2, 1),
        (1, 2, 3, 1),
        (2, 1, 3, 0.333333),
        (2, 2, 2, 1.666667),
    ]
    with pytest.raises(ValueError):
        find_most_similar(sites, stores, "store", ["a", "b"], 0)
