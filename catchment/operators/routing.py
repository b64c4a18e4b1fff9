"""Drive times and routes over a directed road network.

Searches start at the destinations and propagate shortest-path labels along reversed edges, so one
search serves every origin. Keeping the top k labels per node is exact: if k destinations outrank
another at some node, they also outrank it wherever its best route passes through that node.

A search has three phases. First, each tile propagates labels from its own destinations to its
border. The labels then propagate across the overlay graph, in iterations that solve a whole region
at a time, read only border nodes and skip regions without updates. Finally, the queried tiles
compute their interior labels, once, from their borders. Interior labels are never persisted or
shuffled during the search.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, struct
from pyspark.sql.types import StructType

from catchment.functions.sphere import distance_m
from catchment.functions.sql import quote_all
from catchment.kernels.paths import LABEL_FIELDS
from catchment.kernels.roads import (
    Digest,
    RoutingConfig,
    answer_in_tile,
    climb_to_border,
    cross_region,
    digest_in_tile,
    fill_tile,
    reach_in_tile,
    trace_in_tile,
)
from catchment.operators.joins import semi_join, lookup_join, prefilter_by_keys
from catchment.operators.nearest import PointIndex
from catchment.operators.network import road_pieces, filter_valid_edges
from catchment.operators.ranking import require_positive_count, top_k
from catchment.operators.road_tiles import RoadTiles, tile_nodes
from catchment.session import (
    MAX_PASSES,
    ROAD_TILE_NODES,
    TILE_ROWS,
    NotConverged,
    broadcast_if_small,
    run_concurrently,
    task_count,
)
from catchment.sources.workspace import (
    TableCache,
    checkpoint,
    checkpoint_observing,
    write_scratch,
)

log = logging.getLogger(__name__)

# A search that keeps all destinations splits those of each region into lanes (batches) of this size.
DESTINATIONS_PER_LANE = 128
# Initial drive-time horizon of an unbounded search in a multi-region network.
FIRST_HORIZON_S = 3_600
# Divisor of FIRST_HORIZON_S that gives the initial horizon of a nearest-destination search.
NEAREST_HORIZONS = 4
PASSES_PER_CHECKPOINT = 16
# Late nearest-destination updates rarely propagate far, so they activate only the tiles they reach.
# Every Nth iteration activates whole regions, so long-range updates do not advance tile by tile.
PASSES_PER_SWEEP = 6
# Number of tiles' worth of persisted labels that each join task handles.
LABELLED_TILES_PER_TASK = 16

_LABEL_SCHEMA = ", ".join(f"{name} bigint" for name in LABEL_FIELDS)
_ADDRESS_SCHEMA = "tile int, region int, lane int, door int"
_MAIL_SCHEMA = f"{_ADDRESS_SCHEMA}, {_LABEL_SCHEMA.replace('bigint', 'array<bigint>')}"
_LEGS_SCHEMA = (
    "node bigint, dest bigint, time_s bigint, length_m bigint, dest_rank int, start boolean,"
    " entry boolean, node_path array<bigint>, lon array<double>, lat array<double>, onward bigint"
)
_LEG_PATH_COLUMNS = ("node_path", "lon", "lat")
_REVERSED_COLUMNS = {
    "node": "dest",
    "tile": "dest_tile",
    "dest": "node",
    "dest_tile": "tile",
}


@dataclass(frozen=True)
class SearchResult:
    """A converged overlay search; ``given`` holds the input labels that each tile is solved from.

    A label has a ``node``, a ``dest``, the minimum ``time_s`` between them, and the minimum
    ``length_m`` among routes with that time. Unless the search is outbound, ``via`` is the lowest
    next-hop node id of such a route.
    """

    tiles: RoadTiles
    rule: RoutingConfig
    given: DataFrame
    lanes: int = 1

    @property
    def labels(self) -> DataFrame:
        """The labels of all nodes."""
        return self.in_tiles(self.given)

    @property
    def reached(self) -> DataFrame:
        """Each labelled ``node``, with one row per lane in which it has a label."""
        return self._run(reach_in_tile, self.given, "node bigint", self.given)

    def in_tiles(self, tiles: DataFrame) -> DataFrame:
        """Return the node labels for the given ``tile`` and ``lane`` pairs."""
        return self._run(fill_tile, self.given, _LABEL_SCHEMA, tiles)

    def at(self, places: DataFrame) -> DataFrame:
        """Return the labels at the nodes of snapped places, solving only their tiles."""
        queries = _build_queries(places)
        if self.rule.k is None:
            reached = self.given.select("tile", "lane").distinct()
            # Spark may replan this join at runtime and then no longer use it to prune regions.
            queries = checkpoint(queries.drop("lane").join(reached, "tile"))
        return self.answer(queries)

    def answer(self, queries: DataFrame) -> DataFrame:
        """Return the labels at each ``start`` by ``tile`` and ``lane``, filtered to ``goal`` if set."""
        return self._run(answer_in_tile, self._asking(queries), _LABEL_SCHEMA, queries)

    def digest(
        self, tile_data: DataFrame, digest: Digest, schema: StructType | str
    ) -> DataFrame:
        """Aggregate the labels inside the task that computes them, to avoid shuffling them.

        ``digest`` receives the labels of one tile and lane, and the ``tile_data`` for that ``tile``.
        """
        tile_fn = partial(digest_in_tile, rule=self.rule, digest=digest)
        return self.tiles.meet(
            "tile", self.given, tile_fn, schema, self.given, self.lanes, tile_data
        )

    def cut_short(self) -> DataFrame:
        """Return each ``dest`` whose search hit the horizon before exhausting the reachable nodes."""
        beyond_horizon = f"filter(dest, (each, n) -> time_s[n] > {self.rule.horizon_s})"
        return self.given.selectExpr(
            f"explode({beyond_horizon}) AS dest", "true AS cut_short"
        ).distinct()

    def routes(self, origins: DataFrame) -> DataFrame:
        """Reconstruct the full route for every label at the snapped ``origins``.

        Each has its ``dest_rank`` at its node, and the arrays ``node_path``, ``lon`` and ``lat``.
        Routes are traced per tile, and the legs are then concatenated by pointer jumping: each
        iteration doubles the number of legs that a row spans.
        """
        legs = self._run(
            trace_in_tile, self._asking(_build_queries(origins)), _LEGS_SCHEMA, None
        )
        gap_error = "raise_error('A route has a gap.')"
        merged_paths = {
            name: expr(f"concat({name}, coalesce(next.{name}, {gap_error}))")
            for name in _LEG_PATH_COLUMNS
        }
        finished = None
        for _ in range(MAX_PASSES.of(origins.sparkSession)):
            legs, metrics = checkpoint_observing(
                legs, underway="count(if(start, onward, NULL))"
            )
            newly_finished = legs.where("onward IS NULL")
            pending = legs.where("onward IS NOT NULL")
            finished = (
                newly_finished
                if finished is None
                else finished.unionByName(newly_finished)
            )
            if not metrics["underway"]:
                return finished.where("start").drop("start", "entry", "onward")
            next_legs = (
                finished.unionByName(pending)
                .where("entry")
                .selectExpr(
                    "node AS onward",
                    "dest",
                    f"struct({', '.join(_LEG_PATH_COLUMNS)}, onward) AS next",
                )
            )
            legs = pending.join(next_legs, ["onward", "dest"], "left")
            legs = legs.withColumns(
                {**merged_paths, "onward": col("next.onward")}
            ).drop("next")
        raise NotConverged("Some routes had not reached their destination.")

    def _asking(self, queries: DataFrame) -> DataFrame:
        """Union the input labels with one row of collected queries per tile and lane."""
        query_list = expr("collect_list(struct(start, goal)) AS asked")
        grouped_queries = queries.groupBy("tile", "lane").agg(query_list)
        return self.given.unionByName(grouped_queries, allowMissingColumns=True)

    def _run(
        self, kernel, messages: DataFrame, schema: str, wanted: DataFrame | None
    ) -> DataFrame:
        tile_fn = partial(kernel, rule=self.rule)
        return self.tiles.meet("tile", messages, tile_fn, schema, wanted, self.lanes)


@dataclass(frozen=True)
class LabelUpdate:
    """The node ``labels`` after an incremental update, and each ``tile`` that was recomputed."""

    labels: DataFrame
    redone: DataFrame


class RoadNetwork:
    """The routable part of a road network, preprocessed for repeated searches.

    If ``cache_dir`` is set, the tiles and overlay are cached there and reused until ``version``,
    which must cover both input tables, changes. Searches take destinations that have been
    snapped and have an integer ``dest`` column.
    """

    def __init__(
        self,
        nodes: DataFrame,
        edges: DataFrame,
        cache_dir: str | None = None,
        version: object = None,
    ):
        self._spark = spark = nodes.sparkSession
        self._edges, self.version = edges, version
        nodes_per_tile = min(ROAD_TILE_NODES.of(spark), TILE_ROWS.of(spark))
        self._shelf = cache = TableCache(spark, cache_dir, (version, nodes_per_tile))
        self.nodes = cache.keep(
            "tiled_nodes", partial(tile_nodes, nodes, edges, nodes_per_tile)
        )
        self._index, self.tiles = run_concurrently(
            spark,
            [
                partial(
                    PointIndex,
                    self.nodes,
                    "node_id",
                    1,
                    carry=["tile"],
                    shelf=cache.branch(),
                ),
                partial(RoadTiles, self.nodes, edges, cache.branch()),
            ],
        )

    @cached_property
    def top_speed(self) -> float:
        """An upper bound on the straight-line speed of any route, in metres per second."""

        def compute_max_speed() -> DataFrame:
            edges = filter_valid_edges(
                self.nodes.select("node_id", "lon", "lat"), self._edges
            )
            edge_distance = distance_m("src_lon", "src_lat", "dst_lon", "dst_lat")
            return edges.selectExpr(
                f"coalesce(max(({edge_distance} + 1) / time_s), 0D) AS speed"
            )

        return (
            self._shelf.branch().keep("top_speed", compute_max_speed).first()["speed"]
        )

    def snap(self, places: DataFrame) -> DataFrame:
        """Add each place's nearest ``node``, its ``tile``, and the ``off_road_m`` distance to it.

        All three are null for a place without valid coordinates.
        """
        return self._index.attach(places).selectExpr(
            *quote_all(places.columns),
            "get(nearest, 0).node_id AS node",
            "get(nearest, 0).tile AS tile",
            "get(nearest, 0).distance_m AS off_road_m",
        )

    def nearest(
        self, destinations: DataFrame, k: int, outbound: bool = False
    ) -> SearchResult:
        """Find each node's k nearest destinations by drive time, breaking ties by lowest id.

        With ``outbound``, the drive is from the destination to the node instead.
        """
        require_positive_count(k)
        return self._search(
            _nearest_seed_labels(destinations, k), RoutingConfig(k=k, outbound=outbound)
        )

    def nearest_from(
        self, origins: DataFrame, destinations: DataFrame, k: int
    ) -> DataFrame:
        """Compute ``nearest(destinations, k).at(origins)``, without ``via``, for a few snapped origins.

        The search runs outwards from the origins, so only nearby regions are read, regardless of
        network size. An origin is resolved once it has k destinations within the horizon, or has
        exhausted its reachable nodes. The horizon doubles for the remaining origins.
        """
        require_positive_count(k)
        targets = _top_k_per_node(destinations, k).selectExpr(
            "tile", "node", "dest AS goal"
        )
        targets = checkpoint(targets)
        pending = origins.select("tile", "node")
        results = []
        for attempt in range(MAX_PASSES.of(self._spark)):
            horizon_s = FIRST_HORIZON_S // NEAREST_HORIZONS << attempt
            search, _ = self._search_in_lanes(
                pending, RoutingConfig(outbound=True, horizon_s=horizon_s)
            )
            candidates = search.at(targets).join(targets, "node")
            ranked = checkpoint(top_k(candidates, ["dest"], ["time_s", "goal"], k))
            complete = ranked.where(f"_rank = {k} AND time_s <= {horizon_s}")
            unresolved = search.cut_short().join(complete, "dest", "left_anti")
            unresolved = unresolved.selectExpr("dest AS node")
            pending, metrics = write_scratch(semi_join(pending, unresolved, ["node"]))
            labels = ranked.selectExpr(
                "dest AS node", "goal AS dest", "time_s", "length_m"
            )
            results.append(labels.join(pending, "node", "left_anti"))
            if not metrics["rows"]:
                return reduce(DataFrame.union, results)
        raise NotConverged("Some nearest destinations were still in doubt.")

    def within(self, destinations: DataFrame, limit_s: int) -> SearchResult:
        """Find every destination that each node can reach within the time limit.

        Destinations on the same node share a search, so ``dest`` is the destination's node.
        """
        return self._search_in_lanes(destinations, RoutingConfig(limit_s=limit_s))[0]

    def between(self, pairs: DataFrame, limit_s: int | None = None) -> DataFrame:
        """Return ``time_s`` and ``length_m`` from ``node`` to the node ``dest``, where a route exists.

        ``pairs`` also has their ``tile`` and ``dest_tile``. To avoid traversing the whole network
        for nearby pairs, a search without a limit stops at a horizon, which doubles for unresolved
        pairs. Origins and destinations have separate horizons, and each search starts from the side
        with the smaller estimated search area. A pair is unreachable once the search from either
        endpoint is exhausted, which happens immediately at a dead end. Two large connected
        components would be fully traversed first, so pairs still unresolved after a search from
        each side are dropped if their endpoints are in different components.
        """
        pairs = pairs.select(*_REVERSED_COLUMNS).dropna().distinct()
        if limit_s is not None or self.tiles.counts["region"] == 1:
            return self._costs(checkpoint(pairs), RoutingConfig(limit_s=limit_s))[0]

        count_exprs = {
            side: f"approx_count_distinct(if(sure, NULL, {side}))"
            for side in ("node", "dest")
        }
        pairs, metrics = write_scratch(
            pairs.selectExpr("*", "false AS sure"), **count_exprs
        )
        horizons = {"dest": FIRST_HORIZON_S, "node": 2 * FIRST_HORIZON_S}
        results, unsearched_sides = [], set(horizons)
        for _ in range(MAX_PASSES.of(self._spark)):
            side = min(horizons, key=lambda name: metrics[name] * horizons[name] ** 2)
            rule = RoutingConfig(outbound=side == "node", horizon_s=horizons[side])
            horizons[side] *= 2
            evaluated = self._judge(pairs.select(*_REVERSED_COLUMNS), rule)
            evaluated, metrics = write_scratch(
                evaluated, in_doubt="count_if(NOT sure)", **count_exprs
            )
            reachable = evaluated.where("sure AND time_s IS NOT NULL")
            results.append(reachable.select("node", "dest", "time_s", "length_m"))
            log.debug(
                "%d pairs in doubt beyond %d s", metrics["in_doubt"], rule.horizon_s
            )
            if not metrics["in_doubt"]:
                return reduce(DataFrame.union, results)
            pairs = evaluated.where("NOT sure")
            if unsearched_sides == {side}:
                pairs, metrics = write_scratch(self._in_one_piece(pairs), **count_exprs)
            unsearched_sides.discard(side)
        raise NotConverged("Some drive times were still in doubt.")

    def _judge(self, pairs: DataFrame, rule: RoutingConfig) -> DataFrame:
        """Add each pair's costs from a search up to the horizon, flagging final results as ``sure``."""

        def reverse_if_outbound(df: DataFrame) -> DataFrame:
            renames = _REVERSED_COLUMNS if rule.outbound else {}
            return df.toDF(*(renames.get(name, name) for name in df.columns))

        costs, search = self._costs(reverse_if_outbound(pairs), rule)
        flagged = lookup_join(reverse_if_outbound(pairs), search.cut_short(), ["dest"])
        is_final = f"(cut_short IS NULL OR time_s <= {rule.horizon_s}) IS TRUE AS sure"
        return reverse_if_outbound(
            flagged.join(costs, ["node", "dest"], "left").selectExpr("*", is_final)
        )

    def _in_one_piece(self, pairs: DataFrame) -> DataFrame:
        """Filter to pairs whose endpoints are in the same weakly connected component."""
        components = self._shelf.branch().keep(
            "pieces", partial(road_pieces, self.nodes, self._edges)
        )
        for side in ("node", "dest"):
            side_components = components.selectExpr(
                f"node_id AS {side}", f"component_id AS {side}_piece"
            )
            pairs = pairs.join(side_components, side)
        return pairs.where("node_piece = dest_piece").drop("node_piece", "dest_piece")

    def _costs(
        self, pairs: DataFrame, rule: RoutingConfig
    ) -> tuple[DataFrame, SearchResult]:
        targets = pairs.selectExpr("dest_tile AS tile", "dest AS node")
        search, lanes = self._search_in_lanes(targets, rule)
        queries = lookup_join(pairs, lanes, ["dest"], "inner")
        queries = queries.selectExpr("tile", "lane", "node AS start", "dest AS goal")
        return search.answer(queries).drop("via"), search

    def labels_at(self, labels: DataFrame, places: DataFrame) -> DataFrame:
        """Filter persisted labels, or any rows keyed by ``node``, to the nodes of ``places``."""
        return self._join_labels(labels, places.select("node").distinct())

    def _join_labels(self, labels: DataFrame, nodes: DataFrame) -> DataFrame:
        """Join labels to nodes with an explicit partition count.

        Labels compress so well that partitioning by size in bytes would give a task millions of rows.
        """
        num_partitions = max(
            task_count(self._spark),
            self.tiles.counts["tile"] // LABELLED_TILES_PER_TASK,
        )
        labels = prefilter_by_keys(labels, "node", nodes.select("node")).repartition(
            num_partitions, "node"
        )
        return labels.join(
            nodes.repartition(num_partitions, "node").hint("merge"), "node"
        )

    def revise_nearest(
        self,
        labels: DataFrame,
        before: DataFrame,
        after: DataFrame,
        k: int,
        places: DataFrame | None = None,
    ) -> LabelUpdate:
        """Incrementally update the labels of ``nearest(before, k)`` to those of ``nearest(after, k)``.

        Only tiles that gain a destination or lose a label rerun their local search, and their updates
        propagate across the overlay only while they improve labels. Unaffected tiles keep their
        labels. If snapped ``places`` are given, only the labels of their nodes are returned.
        """
        removed, metrics = checkpoint_observing(
            before.join(after, ["node", "dest"], "left_anti")
        )
        removed = broadcast_if_small(removed.select("dest"), metrics["rows"])
        invalidated_nodes = labels.join(removed, "dest", "left_semi").select("node")
        new_dest_nodes = after.join(before, ["node", "dest"], "left_anti").select(
            "node"
        )
        affected = self.labels_at(
            self.tiles.members, checkpoint(invalidated_nodes.union(new_dest_nodes))
        )
        borders = self.tiles.members.where("border").selectExpr("*", "0 AS lane")
        retained = _labels_to_messages(
            self._join_labels(labels, borders).join(removed, "dest", "left_anti")
        )
        tables = [affected.selectExpr("tile", "0 AS lane").distinct()]
        tables.append(retained.union(_nearest_seed_labels(after, k)))
        affected, seeds = run_concurrently(
            self._spark, [partial(checkpoint, df) for df in tables]
        )

        updates = self._search(seeds, RoutingConfig(k=k), affected, known=seeds).given
        recomputed_tiles = affected.union(updates.select("tile", "lane")).distinct()
        search = SearchResult(self.tiles, RoutingConfig(k=k), seeds.union(updates))
        tiles = broadcast_if_small(
            recomputed_tiles.select("tile"), self.tiles.counts["tile"]
        )
        if places is None:
            places = self.nodes.selectExpr("tile", "node_id AS node")
            recomputed_labels = search.in_tiles(recomputed_tiles)
        else:
            recomputed_labels = search.at(places.join(tiles, "tile", "left_semi"))
        unchanged_labels = self.labels_at(
            labels, places.join(tiles, "tile", "left_anti")
        )
        return LabelUpdate(
            recomputed_labels.unionByName(unchanged_labels), recomputed_tiles
        )

    def _search_in_lanes(
        self, targets: DataFrame, rule: RoutingConfig
    ) -> tuple[SearchResult, DataFrame]:
        """Search from nodes batched into lanes by proximity; also return each ``dest``'s ``lane``."""
        targets = targets.where("node IS NOT NULL").select("tile", "node").distinct()
        row_number = f"row_number() OVER (PARTITION BY {self.tiles.region_of_tile} ORDER BY tile, node)"
        # Lane ids are unique across regions, so incoming updates never activate a region's own lanes.
        num_regions = self.tiles.counts["region"]
        region = self.tiles.region_of_tile
        lane = f"int(({row_number} - 1) DIV {DESTINATIONS_PER_LANE}) * {num_regions} + {region} AS lane"
        targets, metrics = checkpoint_observing(
            targets.selectExpr("*", "node AS dest", lane),
            lanes=f"coalesce(max(lane), 0) DIV {num_regions} + 1",
        )
        return self._search(
            _seed_labels(targets), rule, targets, metrics["lanes"]
        ), targets.select("dest", "lane")

    def _search(
        self,
        seeds: DataFrame,
        rule: RoutingConfig,
        initial_tiles: DataFrame | None = None,
        lanes: int = 1,
        known: DataFrame | None = None,
    ) -> SearchResult:
        """Search ``initial_tiles`` (default: all), then propagate across the overlay to convergence."""
        run_kernel = partial(self.tiles.meet, schema=_MAIL_SCHEMA, lanes=lanes)
        region_fn = partial(
            cross_region, rule=rule, region_tiles=self.tiles.region_tiles
        )
        checkpoint_messages = partial(
            checkpoint_observing,
            offers="count_if(tile IS NULL)",
            saved="coalesce(sum(if(tile IS NULL, 0, size(node))), 0)",
        )
        tile_fn = partial(climb_to_border, rule=rule)
        messages, metrics = checkpoint_messages(
            run_kernel("tile", seeds, tile_fn, wanted=initial_tiles)
        )
        tile_inputs = messages.where("tile IS NOT NULL")
        iteration = 0
        while metrics["offers"]:
            if iteration == MAX_PASSES.of(self._spark):
                raise NotConverged(
                    f"Drive times were still improving after {iteration} passes."
                )
            updates = messages.where("tile IS NULL")
            iteration = iteration + 1
            current = (
                tile_inputs if known is None else tile_inputs.union(known)
            ).where("region IS NOT NULL")
            is_full_sweep = rule.k is None or iteration % PASSES_PER_SWEEP == 1
            active_tiles = None if is_full_sweep else updates.selectExpr("door AS tile")
            propagated = run_kernel(
                "region",
                updates.union(current),
                region_fn,
                wanted=updates,
                awake=active_tiles,
            )
            messages, metrics = checkpoint_messages(propagated)
            log.debug("Pass %d saved %d labels", iteration, metrics["saved"])
            tile_inputs = tile_inputs.union(messages.where("tile IS NOT NULL"))
            if iteration % PASSES_PER_CHECKPOINT == 0:
                tile_inputs = checkpoint(tile_inputs.hint("rebalance"))
        return SearchResult(self.tiles, rule, tile_inputs, lanes)


def _labels_to_messages(labels: DataFrame) -> DataFrame:
    label = struct(*(col(name).cast("bigint").alias(name) for name in LABEL_FIELDS))
    grouped = labels.groupBy("tile", "region", "lane").agg(
        collect_list(label).alias("labels")
    )
    fields = (f"labels.{name}" for name in LABEL_FIELDS)
    return grouped.selectExpr("tile", "region", "lane", "int(NULL) AS door", *fields)


def _seed_labels(destinations: DataFrame) -> DataFrame:
    """Create a zero-cost label for each destination at its own node."""
    seed_exprs = ("int(NULL) AS region", "0 AS time_s", "0 AS length_m", "node AS via")
    return _labels_to_messages(
        destinations.selectExpr("tile", "lane", "node", "dest", *seed_exprs)
    )


def _top_k_per_node(destinations: DataFrame, k: int) -> DataFrame:
    """Keep the k lowest destination ids per node, since no others can rank among the k nearest."""
    snapped = destinations.where("node IS NOT NULL").selectExpr(
        "tile", "0 AS lane", "node", "dest"
    )
    return top_k(snapped, ["node"], ["dest"], k)


def _nearest_seed_labels(destinations: DataFrame, k: int) -> DataFrame:
    return _seed_labels(_top_k_per_node(destinations, k))


def _build_queries(places: DataFrame) -> DataFrame:
    nodes = places.where("node IS NOT NULL").select("tile", "node").distinct()
    return nodes.selectExpr(
        "tile", "0 AS lane", "node AS start", "bigint(NULL) AS goal"
    )
