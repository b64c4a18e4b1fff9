from __future__ import annotations

import numpy as np
import pytest

from catchment.functions.polygons import signed_area
from catchment.operators.containment import points_in_polygons
from catchment.operators.enrich import Variable
from catchment.operators.routing import RoadNetwork, SearchResult
from catchment.operators.service_areas import drive_time_areas, aggregate_by_drive_time
from tests import brute
from tests.support import POINT_SCHEMA, add_row_ids, collect_sorted, table
from tests.test_routing import (
    EDGE_SCHEMA,
    EDGES,
    NODE_SCHEMA,
    NODES,
    ROADS,
    STORES,
    make_tiled_network,
)


@pytest.mark.parametrize("west, jitter", [(0.0, 0.0), (179.955, 0.003)])
def test_area_contains_exactly_the_points_whose_nearest_node_is_within_drive_time(
    spark, west, jitter
):
    """Cover a regular grid (four cells share each corner) and a jittered grid across the antimeridian."""
    rng = np.random.default_rng(7)

    def make_shifted_points(coords) -> list[tuple]:
        return add_row_ids(
            ((lon + west + 180) % 360 - 180, lat) for lon, lat in coords.tolist()
        )

    nodes = make_shifted_points(
        np.array(NODES)[:, 1:] + rng.normal(0, jitter, (len(NODES), 2))
    )
    stores = make_shifted_points(np.array([(0.05, 0.03), (0.0, 0.0), (0.1, 0.1)]))
    points = make_shifted_points(rng.uniform(-0.04, 0.14, (6_000, 2)))
    roads = brute.Roads(nodes, EDGES)
    network = RoadNetwork(
        table(spark, NODE_SCHEMA, nodes), table(spark, EDGE_SCHEMA, EDGES)
    )
    areas = drive_time_areas(
        table(spark, POINT_SCHEMA, stores), "id", network, 2, 3_000
    ).checkpoint()
    assert collect_sorted(
        areas.selectExpr("id", "clipped", f"{signed_area()} BETWEEN 1e-5 AND 1e-2")
    ) == [
        (0, False, True),
        (1, True, True),
        (2, True, True),
    ]

    polygons = areas.selectExpr("id AS store", "rings")
    matches = points_in_polygons(
        table(spark, POINT_SCHEMA, points), polygons, "half_open"
    )
    matches = set(collect_sorted(matches.select("store", "id")))
    for store_id, *store_coords in stores:
        routes = roads.towards(roads.snap(*store_coords))
        within_limit = np.isin(
            roads.ids, [node for node, route in routes.items() if route[0] <= 2]
        )
        for point_id, lon, lat in points:
            distances_m = brute.metres(lon, lat, roads.lons, roads.lats)
            min_inside_m = distances_m[within_limit].min()
            min_outside_m = distances_m[~within_limit].min()
            if (
                abs(min_inside_m - min_outside_m) > 1
                and not 2_970 < min_inside_m <= 3_000
            ):
                assert ((store_id, point_id) in matches) == (
                    min_inside_m < min(min_outside_m, 3_000)
                )


def test_aggregates_within_tiles_without_materializing_labels(spark, monkeypatch):
    monkeypatch.delattr(SearchResult, "in_tiles")
    network = make_tiled_network(spark, 32, 64)
    limits = (5, 0, 2)
    stores, points = (
        table(network.nodes.sparkSession, POINT_SCHEMA, rows)
        for rows in (STORES, NODES)
    )
    variables = [Variable("people", value="id"), Variable("halves", value="0.5D")]
    expected = []
    for store_id, *store_coords in STORES:
        routes = ROADS.towards(ROADS.snap(*store_coords))
        drive_times = {
            point_id: routes.get(ROADS.snap(*coords), [np.inf])[0]
            for point_id, *coords in NODES
        }
        for limit in limits:
            reachable_ids = [
                point_id for point_id, time_s in drive_times.items() if time_s <= limit
            ]
            expected.append(
                (store_id, limit, sum(reachable_ids), len(reachable_ids) / 2)
            )
    actual = aggregate_by_drive_time(stores, "id", points, variables, network, limits)
    assert collect_sorted(actual) == sorted(expected)


def test_tiled_areas_match_broadcast_areas(spark, cramped):
    def compute_areas(session) -> list[tuple]:
        roads = table(session, NODE_SCHEMA, NODES[:-1]), table(
            session, EDGE_SCHEMA, EDGES
        )
        stores = table(session, POINT_SCHEMA, STORES[:-1])
        return collect_sorted(
            drive_time_areas(stores, "id", RoadNetwork(*roads), 3, 1_000)
        )

    tiled_areas = compute_areas(cramped)
    assert len(tiled_areas) == len(STORES) - 1 and tiled_areas == compute_areas(spark)
