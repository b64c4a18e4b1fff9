from __future__ import annotations

import logging
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame

from catchment.operators import road_tiles, routing
from catchment.operators.closest import (
    find_closest_routes,
    drive_times_within_groups,
    with_nearest_by_road,
)
from catchment.operators.network import connected_components, with_invalid_edge_reason
from catchment.operators.routing import RoadNetwork
from catchment.session import MAX_PASSES, REGION_TILES, ROAD_TILE_NODES, NotConverged
from tests import brute
from tests.support import POINT_SCHEMA, add_row_ids, collect_sorted, table, vertices

GRID_SIZE = 11
NODE_SCHEMA = "node_id bigint, lon double, lat double"
EDGE_SCHEMA = "src bigint, dst bigint, time_s bigint, length_m bigint"
STORE_SCHEMA = "dest bigint, lon double, lat double"

NODES = add_row_ids(
    [
        *((x / 100, y / 100) for y in range(GRID_SIZE) for x in range(GRID_SIZE)),
        (0.0, 0.0),
        (9.0, 9.0),
    ]
)
STORES = [
    (7, 0.011, 0.02),
    (3, 0.009, 0.02),
    (5, 0.01, 0.02),
    (1, 0.09, 0.03),
    (4, 0.05, 0.09),
    (9, 9.0, 9.1),
]


def make_street_grid() -> list[tuple]:
    """Build a grid with many equal-cost routes, a hub, and one-way, parallel and invalid edges."""
    rng = np.random.default_rng(5)
    adjacent_pairs = [
        (n, n + 1) for n in range(GRID_SIZE**2) if (n + 1) % GRID_SIZE
    ] + [(n, n + GRID_SIZE) for n in range(GRID_SIZE**2 - GRID_SIZE)]
    streets = [
        edge
        for pair in adjacent_pairs
        for edge in (pair, pair[::-1], pair)
        if rng.random() < 0.8
    ]
    edges = [(*edge, *rng.integers(1, 3, 2).tolist()) for edge in streets]
    edges += [(60, dst, 6, 1) for dst in range(0, GRID_SIZE**2, 7)]
    return edges + [
        (3, 3, 1, 1),
        (3, 999, 1, 1),
        (3, 100, 0, 1),
        (3, 101, None, 1),
        (3, 102, 1, None),
    ]


EDGES = make_street_grid()
ROADS = brute.Roads(NODES, EDGES)


@pytest.fixture(scope="module")
def network(cramped):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(road_tiles, "HUB_DEGREE", 12)
        return RoadNetwork(
            table(cramped, NODE_SCHEMA, NODES), table(cramped, EDGE_SCHEMA, EDGES)
        )


def snap_to_nodes(network: RoadNetwork, stores):
    snapped = [(dest, ROADS.snap(lon, lat)) for dest, lon, lat in stores]
    nodes = network.nodes.withColumnRenamed("node_id", "node")
    return (
        table(nodes.sparkSession, "dest bigint, node bigint", snapped)
        .join(nodes, "node")
        .checkpoint()
    )


def test_search_and_incremental_update_match_dijkstra(network):
    assert network.nodes.select("tile").distinct().count() > 2
    old_dests = snap_to_nodes(network, STORES)
    labels = network.nearest(old_dests, 2).labels
    assert collect_sorted(labels) == ROADS.labels(STORES, 2)

    updated_stores = [STORES[0], STORES[2], (1, 0.06, 0.0), STORES[4], (2, 0.1, 0.1)]
    revised = network.revise_nearest(
        labels, old_dests, snap_to_nodes(network, updated_stores), 2
    )
    assert collect_sorted(revised.labels) == ROADS.labels(updated_stores, 2)
    assert collect_sorted(
        network.revise_nearest(labels, old_dests, old_dests, 2).labels
    ) == collect_sorted(labels)


def test_later_passes_write_only_changed_rows(network, caplog):
    with caplog.at_level(logging.DEBUG, routing.__name__):
        network.nearest(snap_to_nodes(network, NODES[:100:6]), 2)
    first_count, *later_counts = (record.args[1] for record in caplog.records)
    assert len(later_counts) > 1 and sum(later_counts) < first_count


def make_tiled_network(
    spark, tile_nodes: int, region_tiles: int, edges=EDGES
) -> RoadNetwork:
    session = spark.newSession()
    session.conf.set(ROAD_TILE_NODES.key, tile_nodes)
    session.conf.set(REGION_TILES.key, region_tiles)
    return RoadNetwork(
        table(session, NODE_SCHEMA, NODES), table(session, EDGE_SCHEMA, edges)
    )


def test_single_region_converges_in_one_pass_over_border_nodes(spark, caplog):
    streets = [edge for edge in EDGES if edge[2] != 6]
    network = make_tiled_network(spark, 14, 64, streets)
    reference = brute.Roads(NODES, streets)
    border_nodes = {
        node
        for (node,) in network.tiles.members.where("border").select("node").collect()
    }
    assert (
        network.tiles.counts == {"tile": 9, "region": 1}
        and len(border_nodes) < len(NODES) / 2
    )
    assert (
        set(np.ravel(collect_sorted(network.tiles.shortcuts["src", "dst"])))
        == border_nodes
    )

    stores = NODES[: GRID_SIZE**2 : 4]
    old_dests = snap_to_nodes(network, stores)
    with caplog.at_level(logging.DEBUG, routing.__name__):
        solution = network.nearest(old_dests, 2)
    assert len(caplog.records) == 1
    visited_nodes = solution.given.where("region IS NOT NULL").selectExpr(
        "explode(node)"
    )
    assert {node for (node,) in visited_nodes.collect()} == border_nodes
    labels = solution.labels.checkpoint()
    assert collect_sorted(labels) == reference.labels(stores, 2)

    revised = network.revise_nearest(labels, old_dests, old_dests.where("dest > 0"), 2)
    assert collect_sorted(revised.labels) == reference.labels(stores[1:], 2)
    assert revised.redone.count() <= 3


def test_later_passes_activate_only_tiles_that_receive_updates(spark, monkeypatch):
    streets = [edge for edge in EDGES if edge[2] != 6]
    stores = NODES[: GRID_SIZE**2 : 17]
    network = make_tiled_network(spark, 7, 9, streets)
    partial_region_calls = spark.sparkContext.accumulator(0)
    assert network.tiles.counts == {"tile": 18, "region": 2}
    original_cross_region = routing.cross_region

    def cross_region_spy(overlay, messages, **kwargs):
        partial_region_calls.add(int(len(set(overlay.holders[1])) < 7))
        return original_cross_region(overlay, messages, **kwargs)

    monkeypatch.setattr(routing, "cross_region", cross_region_spy)
    labels = network.nearest(snap_to_nodes(network, stores), 3).labels
    assert collect_sorted(labels) == brute.Roads(NODES, streets).labels(stores, 3)
    assert partial_region_calls.value > 0


def test_incremental_update_shuffles_only_labels_of_requested_places(spark, event_log):
    network = make_tiled_network(spark, 14, 64)
    stores = NODES[: GRID_SIZE**2 : 4]
    old_dests = snap_to_nodes(network, stores)
    places = snap_to_nodes(network, [*NODES[1:120:13], NODES[1]])
    labels = network.nearest(old_dests, 2).labels.checkpoint()
    revised = network.revise_nearest(
        labels, old_dests, old_dests.where("dest > 0"), 2, places
    )
    expected = [
        label for label in ROADS.labels(stores[1:], 2) if label[0] in range(1, 120, 13)
    ]
    assert collect_sorted(revised.labels) == expected

    with event_log() as tasks:
        assert len(network.labels_at(labels, places).collect()) == len(expected)
    shuffle_records = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert shuffle_records < labels.count() / 2


def test_drive_time_matrix_expands_horizon_until_all_pairs_are_resolved(
    spark, monkeypatch
):
    monkeypatch.setattr(routing, "FIRST_HORIZON_S", 9)
    network = make_tiled_network(spark, 32, 2)
    session = network.nodes.sparkSession
    columns = "lon double, lat double, town int"
    origins = [
        (*node, node[0] % 2) for node in [*NODES[::5], NODES[-1], (500, None, None)]
    ]
    stores = [
        (*store, town) for store in STORES for town in (0, 1) if store[0] + town != 4
    ]
    result = drive_times_within_groups(
        table(session, f"id bigint, {columns}", origins),
        table(session, f"shop bigint, {columns}", stores),
        "town",
        network,
    )
    expected = [
        (
            origin,
            store_id,
            *ROADS.towards(ROADS.snap(*store_coords)).get(
                ROADS.snap(*origin_coords), (None, None)
            )[:2],
        )
        for origin, *origin_coords, town in origins[:-1]
        for store_id, *store_coords, store_town in sorted(stores)
        if town == store_town
    ]
    assert (
        collect_sorted(result.select("id", "shop", "time_s", "distance_m")) == expected
    )


def make_linear_network(spark, gaps=()) -> tuple[RoadNetwork, DataFrame]:
    """Return a 400-node path graph (four regions, 100 s per edge) and all of its node pairs."""
    session = spark.newSession()
    session.conf.set(ROAD_TILE_NODES.key, 50)
    session.conf.set(REGION_TILES.key, 2)
    nodes = session.range(400).selectExpr(
        "id AS node_id", "id / 100 AS lon", "0D AS lat"
    )
    edge_starts = [n for n in range(399) if n not in gaps]
    edges = [
        (n + reverse, n + 1 - reverse, 100, 9)
        for n in edge_starts
        for reverse in (0, 1)
    ]
    network = RoadNetwork(nodes, table(session, EDGE_SCHEMA, edges))
    endpoints = network.nodes.selectExpr("node_id AS node", "tile")
    return network, endpoints.crossJoin(endpoints.toDF("dest", "dest_tile"))


@pytest.fixture
def searches(monkeypatch) -> list[tuple]:
    """Record the number of source nodes and the time horizon of each `_search_in_lanes` call."""
    original_search = RoadNetwork._search_in_lanes
    calls = []

    def search_spy(self, sources, rule):
        calls.append((sources.select("node").distinct().count(), rule.horizon_s))
        return original_search(self, sources, rule)

    monkeypatch.setattr(RoadNetwork, "_search_in_lanes", search_spy)
    return calls


def test_distant_pairs_are_searched_from_the_side_with_fewer_nodes(spark, searches):
    network, pairs = make_linear_network(spark)
    result = network.between(pairs.where("dest = 0 AND node < 70"))
    assert collect_sorted(result) == [(n, 0, 100 * n, 9 * n) for n in range(70)]
    assert searches == [(1, 3_600), (1, 7_200)]


def test_search_stops_early_for_pairs_in_different_components(spark, searches):
    network, pairs = make_linear_network(spark, gaps=[199])
    result = network.between(pairs.where("dest = 0 AND node IN (3, 399)"))
    assert collect_sorted(result) == [(3, 0, 300, 27)]
    assert max(horizon_s for num_sources, horizon_s in searches if num_sources) == 7_200


def test_search_from_few_origins_expands_until_k_found_or_graph_exhausted(
    spark, monkeypatch
):
    monkeypatch.setattr(routing, "FIRST_HORIZON_S", 32)
    monkeypatch.delattr(RoadNetwork, "nearest")
    network = make_tiled_network(spark, 14, 5)
    session = network.nodes.sparkSession
    origins = [*NODES[12::27], NODES[-1], (500, None, None)]
    stores = table(session, STORE_SCHEMA, STORES)
    result = with_nearest_by_road(
        table(session, POINT_SCHEMA, origins), stores, "dest", network, 2
    )
    nearest_by_node = defaultdict(list)
    for node, dest, time_s, length_m, _ in ROADS.labels(STORES, 2):
        nearest_by_node[node].append((time_s, dest, length_m))
    assert collect_sorted(result["id", "nearest"]) == [
        (n, sorted(nearest_by_node[n]) or None) for n, *_ in origins
    ]


def test_local_search_prunes_distant_region_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ROAD_TILE_NODES.key, 50)
    session.conf.set(REGION_TILES.key, 2)
    nodes = session.range(400).selectExpr(
        "id AS node_id", "id / 100 AS lon", "0D AS lat"
    )
    adjacent_pairs = session.range(399).selectExpr(
        "stack(2, id, id + 1, id + 1, id) AS (src, dst)"
    )
    edges = adjacent_pairs.selectExpr("*", "100L AS time_s", "1000L AS length_m")
    network = RoadNetwork(nodes, edges, str(tmp_path), version=1)
    places = network.nodes.selectExpr("tile", "node_id AS node", "node_id AS dest")
    origin = places.where("node = 48")
    local_partition = f"region={origin.first().tile // 2}"
    distant_files = [
        file
        for file in tmp_path.glob("**/region=*/*.parquet")
        if file.parent.name != local_partition
    ]
    for file in distant_files:
        # Corrupt the file so that reading it fails the test.
        file.write_text("not Parquet")
    result = network.nearest_from(origin, places.where("dest % 5 = 0"), 2)
    assert len(distant_files) == 3 and collect_sorted(result) == [
        (48, 45, 300, 3_000),
        (48, 50, 200, 2_000),
    ]


def test_saved_network_is_reused_until_its_version_changes(spark, tmp_path):
    def compute_labels(edges, version: int) -> list:
        tables = table(spark, NODE_SCHEMA, NODES), table(spark, EDGE_SCHEMA, edges)
        network = RoadNetwork(*tables, str(tmp_path), version)
        return collect_sorted(network.nearest(snap_to_nodes(network, STORES), 2).labels)

    assert (
        compute_labels(EDGES, 1)
        == compute_labels([], 1)
        == ROADS.labels(STORES, 2)
        != compute_labels([], 2)
    )


def test_time_limited_search_across_lanes_matches_dijkstra(network, monkeypatch):
    monkeypatch.setattr(routing, "DESTINATIONS_PER_LANE", 2)
    sources = NODES[: GRID_SIZE**2 : 9]
    expected = [label for label in ROADS.labels(sources, len(sources)) if label[2] <= 6]
    assert (
        collect_sorted(network.within(snap_to_nodes(network, sources), 6).labels)
        == expected
    )


def test_lanes_share_shuffled_graph_replicas(spark, event_log, monkeypatch):
    monkeypatch.setattr(routing, "DESTINATIONS_PER_LANE", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    network = make_tiled_network(spark, len(NODES), 1)
    sources = NODES[: GRID_SIZE**2]
    solution = network.within(snap_to_nodes(network, sources), 3)
    with event_log() as tasks:
        labels = collect_sorted(solution.labels)
    assert labels == [
        label for label in ROADS.labels(sources, len(sources)) if label[2] <= 3
    ]
    shuffle_records = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    # Each lane shuffles one message row; replicating the tile per lane would double the count.
    assert len(sources) < shuffle_records < 2 * len(sources)


def test_routes_break_ties_by_lowest_next_hop(cramped, network):
    stores = [(f"0{dest}", lon, lat) for dest, lon, lat in STORES]
    origins = [*NODES[::4], (500, None, None)]
    routes = find_closest_routes(
        table(cramped, POINT_SCHEMA, origins),
        "id",
        table(cramped, "shop string, lon double, lat double", stores),
        "shop",
        network,
        2,
    ).collect()
    labels = {(node, dest): label for node, dest, *label in ROADS.labels(stores, 2)}
    expected = []
    for origin, lon, lat in origins[:-1]:
        start = ROADS.snap(lon, lat)
        candidates = sorted(
            (label[0], dest) for (node, dest), label in labels.items() if node == start
        )
        for rank, (_, dest) in enumerate(candidates, 1):
            path = [start]
            while labels[path[-1], dest][2] != path[-1]:
                path.append(labels[path[-1], dest][2])
            expected.append((origin, rank, dest, *labels[start, dest][:2], path))
    assert sorted(tuple(route)[:-1] for route in routes) == expected
    for route in routes:
        line = [NODES[node][1:] for node in route["node_path"]]
        assert vertices(route["paths"]) == [line if len(line) > 1 else line * 2]


def test_search_handles_empty_edges_and_stores(spark):
    origins = table(spark, POINT_SCHEMA, NODES[:2])
    edgeless_network = RoadNetwork(
        table(spark, NODE_SCHEMA, NODES), table(spark, EDGE_SCHEMA, [])
    )
    result = with_nearest_by_road(
        origins, table(spark, STORE_SCHEMA, [(8, 0.0, 0.0)]), "dest", edgeless_network
    )
    assert collect_sorted(result.select("id", "nearest.dest")) == [(0, [8]), (1, None)]
    assert (
        find_closest_routes(
            origins, "id", table(spark, POINT_SCHEMA, []), "id", edgeless_network
        ).collect()
        == []
    )


@pytest.fixture
def chains(cramped):
    """Return the edges of three long path graphs and one star graph, in random order."""
    edges = [(n, n + 3) for n in range(6_000)] + [(-1, -n) for n in range(2, 3_000)]
    return table(
        cramped,
        "a bigint, b bigint",
        np.random.default_rng(6).permutation(edges).tolist(),
    )


def test_components_merge_across_tasks(chains):
    component_sizes = connected_components(chains).groupBy("root").count()
    assert sorted(row["count"] for row in component_sizes.collect()) == [
        2_001,
        2_001,
        2_001,
        2_999,
    ]


def test_exceeding_max_passes_raises_convergence_error(cramped, network, chains):
    cramped.conf.set(MAX_PASSES.key, 1)
    try:
        with pytest.raises(NotConverged):
            network.nearest(snap_to_nodes(network, STORES), 2)
        with pytest.raises(NotConverged):
            connected_components(chains)
    finally:
        cramped.conf.unset(MAX_PASSES.key)


def test_invalid_edges_are_flagged_with_a_reason(spark):
    validated_edges = with_invalid_edge_reason(
        table(spark, NODE_SCHEMA, NODES), table(spark, EDGE_SCHEMA, EDGES)
    )
    assert collect_sorted(
        validated_edges.where("reason IS NOT NULL").select("dst", "reason")
    ) == [
        (3, "loop"),
        *((dst, "bad cost") for dst in (100, 101, 102)),
        (999, "unknown node"),
    ]
