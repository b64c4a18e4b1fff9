"""Compute origin-to-destination drive times as features, routes or a cost matrix."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from catchment.functions.sphere import located
from catchment.functions.sql import quote_all, quoted
from catchment.operators.features import compute_centroids
from catchment.operators.joins import lookup_join
from catchment.operators.routing import RoadNetwork
from catchment.session import run_concurrently, task_count
from catchment.sources.workspace import checkpoint, checkpoint_observing

_TILES_PER_TASK = 16


class _IndexedDestinations:
    """Destinations with the integer key ``dest`` required for routing, preserving id order."""

    def __init__(self, destinations: DataFrame, dest_id: str):
        centroids = compute_centroids(destinations, dest_id).toDF("_id", "lon", "lat")
        self._is_id = isinstance(centroids.schema["_id"].dataType, IntegralType)
        if self._is_id:
            self.places = centroids.selectExpr("*", "_id AS dest")
        else:
            sorted_centroids = checkpoint(centroids.orderBy("_id"))
            self.places = sorted_centroids.selectExpr(
                "*", "monotonically_increasing_id() AS dest"
            )

    def with_ids(self, labels: DataFrame) -> DataFrame:
        """Map surrogate keys in ``dest`` back to the original destination ids."""
        if self._is_id:
            return labels
        joined = labels.join(self.places.select("dest", "_id"), "dest")
        return joined.drop("dest").withColumnRenamed("_id", "dest")


def attach_labels(snapped: DataFrame, labels: DataFrame, dest_id: str) -> DataFrame:
    """Add ``nearest``, the sorted (``time_s``, id, ``distance_m``) labels for each row's node."""
    entry_expr = f"struct(time_s, dest AS {quoted(dest_id)}, length_m AS distance_m)"
    nearest_by_node = labels.groupBy("node").agg(
        expr(f"sort_array(collect_list({entry_expr})) AS nearest")
    )
    return lookup_join(snapped, nearest_by_node, ["node"])


def _search(
    origins: DataFrame,
    indexed_dests: _IndexedDestinations,
    network: RoadNetwork,
    k: int,
) -> list:
    """Concurrently snap the origins and find the k nearest destinations for every node."""
    return run_concurrently(
        origins.sparkSession,
        [
            lambda: checkpoint(network.snap(origins)),
            lambda: network.nearest(network.snap(indexed_dests.places), k),
        ],
    )


def with_nearest_by_road(
    origins: DataFrame,
    destinations: DataFrame,
    dest_id: str,
    network: RoadNetwork,
    k: int = 6,
) -> DataFrame:
    """Add each origin's k ``nearest`` destinations by drive time, or null if none is reachable.

    On a multi-region network with fewer snapped origins than tiles, search from the origins.
    """
    indexed_dests = _IndexedDestinations(destinations, dest_id)
    counts = network.tiles.counts
    if counts["region"] == 1:
        snapped_origins, solution = _search(origins, indexed_dests, network, k)
        labels = solution.at(snapped_origins)
    else:
        snapped_origins, metrics = checkpoint_observing(
            network.snap(origins), snapped="count(node)"
        )
        if metrics["snapped"] < counts["tile"]:
            labels = network.nearest_from(
                snapped_origins, network.snap(indexed_dests.places), k
            )
        else:
            labels = network.nearest(network.snap(indexed_dests.places), k).at(
                snapped_origins
            )
    labels = indexed_dests.with_ids(labels)
    return attach_labels(snapped_origins, labels, dest_id).selectExpr(
        *quote_all(origins.columns), "nearest"
    )


def find_closest_routes(
    origins: DataFrame,
    origin_id: str,
    destinations: DataFrame,
    dest_id: str,
    network: RoadNetwork,
    k: int = 6,
) -> DataFrame:
    """Return a polyline from each origin to each of its k nearest destinations by drive time.

    ``node_path`` lists the route's nodes and ``paths`` holds its geometry. A single-node route
    repeats its vertex. Polygon origins and destinations are represented by their centroids.
    """
    indexed_dests = _IndexedDestinations(destinations, dest_id)
    origin_points = compute_centroids(origins, origin_id).toDF(
        "origin_id", "lon", "lat"
    )
    snapped_origins, solution = _search(origin_points, indexed_dests, network, k)
    line_expr = "arrays_zip(lon, lat)"
    routes = indexed_dests.with_ids(solution.routes(snapped_origins)).selectExpr(
        "node",
        "dest_rank",
        "dest AS dest_id",
        "time_s",
        "length_m AS distance_m",
        "node_path",
        f"array(if(size(node_path) = 1, concat({line_expr}, {line_expr}), {line_expr})) AS paths",
    )
    return snapped_origins.select("origin_id", "node").join(routes, "node").drop("node")


def drive_times_within_groups(
    origins: DataFrame, destinations: DataFrame, group_col: str, network: RoadNetwork
) -> DataFrame:
    """Compute ``time_s`` and ``distance_m`` for origin-destination pairs sharing ``group_col``.

    Both are null if no route exists. Rows without valid coordinates are dropped, and other input
    columns pass through. Routes may use the whole network, and points on one node share a search.
    """
    snapped_inputs = (
        network.snap(points.where(located())) for points in (origins, destinations)
    )
    snapped_origins, snapped_dests = run_concurrently(
        origins.sparkSession,
        [
            partial(checkpoint, snapped.drop("lon", "lat", "off_road_m"))
            for snapped in snapped_inputs
        ],
    )
    snapped_dests = snapped_dests.withColumnsRenamed(
        {"node": "dest", "tile": "dest_tile"}
    )
    # Add the origin tile to the join key to split large groups. The join output is far larger
    # than its inputs, so derive the partition count from the tile count, not the input size.
    dests_by_tile = snapped_dests.join(
        snapped_origins.select(quoted(group_col), "tile").distinct(), group_col
    )
    num_partitions = max(
        task_count(origins.sparkSession),
        network.tiles.counts["tile"] // _TILES_PER_TASK,
    )
    join_keys = quoted(group_col), "tile"
    snapped_origins, dests_by_tile = (
        df.repartition(num_partitions, *join_keys)
        for df in (snapped_origins, dests_by_tile)
    )
    pairs = snapped_origins.join(dests_by_tile.hint("merge"), [group_col, "tile"])
    costs = network.between(pairs).selectExpr(
        "node", "dest", "time_s", "length_m AS distance_m"
    )
    return lookup_join(pairs, costs, ["node", "dest"]).drop(
        "node", "tile", "dest", "dest_tile"
    )
