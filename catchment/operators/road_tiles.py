"""A road network partitioned into tiles, with an overlay graph for routing across them.

Every node has a home tile and every edge belongs to one tile. A node incident to an edge of another
tile is a *border* node of both. Each tile replaces its interior with *shortcuts*, the fastest
routes between its border nodes, and together these form the *overlay*: a graph of only the border
nodes that preserves drive times. Neighbouring tiles form *regions*, sized so that a region's
shortcuts fit in one task. See Delling, Goldberg, Pajor and Werneck, "Customizable route planning"
(2011).
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from catchment.functions.sphere import to_cartesian, located
from catchment.functions.sql import quote_all
from catchment.kernels.roads import Step, hold_meetings, pack_tile
from catchment.operators.network import filter_valid_edges
from catchment.operators.tiling import Tiling
from catchment.session import REGION_TILES, broadcast_if_small, task_count
from catchment.sources.workspace import TableCache

# Edges of a node whose degree exceeds this are assigned to the tile of their other endpoint.
HUB_DEGREE = 256
GROUPS_PER_TASK = {"tile": 32, "region": 2}
# Maximum number of lanes that run sequentially on one shuffled copy of a tile or region.
LANES_PER_COPY = 16

_COST_FIELDS = "time_s array<bigint>, length_m array<bigint>"
_TILE_SCHEMA = f"""tile int,
    roads struct<nodes array<bigint>, src array<int>, dst array<int>, {_COST_FIELDS},
        lon array<double>, lat array<double>, home array<boolean>, border array<boolean>>,
    overlay struct<src array<bigint>, dst array<bigint>, {_COST_FIELDS}, via array<bigint>,
        shared array<bigint>, peer array<int>>"""


def tile_nodes(nodes: DataFrame, edges: DataFrame, per_tile: int) -> DataFrame:
    """Return the nodes that have valid coordinates, with their home ``tile`` and a ``hub`` flag."""
    nodes = nodes.where(located()).select("node_id", "lon", "lat")
    degrees = (
        edges.selectExpr("explode(array(src, dst)) AS node_id")
        .groupBy("node_id")
        .count()
    )
    # The tiny fourth coordinate breaks ties between nodes at the same location.
    axes = [*to_cartesian(), "node_id * 1e-30"]
    return (
        Tiling(nodes, axes, nodes.count(), per_tile)
        .assign(nodes, axes)
        .join(degrees.where(f"count > {HUB_DEGREE}"), "node_id", "left")
        .selectExpr(*nodes.columns, "_tile AS tile", "count IS NOT NULL AS hub")
    )


class RoadTiles:
    """The roads and shortcuts of every tile, stored in a table cache.

    A search step is a kernel applied to one tile or region and its messages. Searches for many
    destinations are split into batches (``lanes``) that run sequentially on a shared copy of the
    graph, so a task holds one lane's labels at a time. The table is partitioned by region, so
    Spark's dynamic partition pruning skips regions with no work.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame, shelf: TableCache):
        self._spark = nodes.sparkSession
        self.region_tiles = REGION_TILES.of(self._spark)
        self.region_of_tile = f"int(tile DIV {self.region_tiles})"
        (max_tile,) = nodes.selectExpr("coalesce(max(tile), 0)").first()
        self.counts = {
            "tile": max_tile + 1,
            "region": max_tile // self.region_tiles + 1,
        }

        def build_tiles() -> DataFrame:
            # Re-alias the columns so that the two sides of the cogroup are unambiguous.
            sides = (
                side.toDF(*side.columns)
                for side in (_partition_network(nodes, edges), nodes)
            )
            num_tasks = self._task_count("tile", 1)
            edge_groups, node_groups = (
                s.repartitionById(num_tasks, "tile").groupBy("tile") for s in sides
            )
            packed = edge_groups.cogroup(node_groups).applyInArrow(
                pack_tile, _TILE_SCHEMA
            )
            return packed.selectExpr("*", f"{self.region_of_tile} AS region")

        shelf = shelf.branch(self.region_tiles)
        schema = f"{_TILE_SCHEMA}, region int"
        tiles = shelf.keep_partitioned("tiled_roads", build_tiles, schema, by="region")
        self._graphs = {
            "tile": tiles.selectExpr("tile", "region", "roads.*"),
            "region": tiles.selectExpr("tile", "region", "overlay.*"),
        }

    @property
    def shortcuts(self) -> DataFrame:
        """The overlay edges, each with its ``tile`` and ``via``, the first road node on its path."""
        edges = "inline(arrays_zip(src, dst, time_s, length_m, via))"
        return self._graphs["region"].selectExpr("tile", edges)

    @property
    def members(self) -> DataFrame:
        """One row per ``tile`` and member ``node``, with ``home`` and ``border`` flags."""
        nodes = "inline(arrays_zip(nodes, home, border)) AS (node, home, border)"
        return self._graphs["tile"].selectExpr("tile", "region", nodes)

    def meet(
        self,
        by: str,
        messages: DataFrame,
        step: Step,
        schema: str,
        wanted: DataFrame | None = None,
        lanes: int = 1,
        node_data: DataFrame | None = None,
        awake: DataFrame | None = None,
    ) -> DataFrame:
        """Run a step on the ``wanted`` tiles or regions, or by default on all that have messages.

        ``node_data`` has a few rows per node, which are shuffled with the roads of their ``tile``.
        If ``awake`` lists the active tiles, all other tiles and their messages are skipped.
        """
        graphs, max_groups = self._graphs[by], self.counts[by] * lanes
        parallelism = self._spark.sparkContext.defaultParallelism
        lanes_per_copy = max(1, min(LANES_PER_COPY, max_groups // parallelism))
        if awake is not None:
            awake = broadcast_if_small(
                awake.select("tile").distinct(), self.counts["tile"]
            )
            graphs = graphs.join(awake, "tile", "left_semi")
            messages = messages.join(awake, "tile", "left_semi").unionByName(
                messages.where("tile IS NULL")
            )
        if node_data is not None:
            records = collect_list(struct(*quote_all(node_data.drop("tile").columns)))
            packed = node_data.groupBy("tile").agg(records.alias("facts"))
            packed = packed.selectExpr("*", f"{self.region_of_tile} AS region")
            graphs = graphs.unionByName(packed, allowMissingColumns=True)
        graphs = graphs.selectExpr(*sorted({by, "region"}), "struct(*) AS graph")
        if wanted is None or max_groups == 1:
            graphs, messages = (
                side.selectExpr("*", "0 AS copy") for side in (graphs, messages)
            )
        else:
            graphs, messages = self._only(
                graphs, messages, by, wanted, max_groups, lanes_per_copy
            )
        num_copies = math.ceil(lanes / lanes_per_copy)
        # An odd stride avoids skew from every tile's first copy landing in the same few partitions.
        partition_id = expr(f"{by} * {num_copies | 1} + copy")
        return (
            graphs.unionByName(messages, allowMissingColumns=True)
            .repartitionById(self._task_count(by, num_copies), partition_id)
            .sortWithinPartitions(by, "copy", "lane")
            .mapInArrow(partial(hold_meetings, by=by, step=step), schema)
        )

    def _only(
        self,
        graphs: DataFrame,
        messages: DataFrame,
        by: str,
        wanted: DataFrame,
        rows: int,
        lanes_per_copy: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Filter graphs and messages to ``wanted``, with one graph ``copy`` per group of lanes."""
        region = self.region_of_tile if by == "tile" else "region"
        assignments = (
            wanted.groupBy(by)
            .agg(expr("sort_array(collect_set(lane)) AS lanes"))
            .selectExpr(by, "posexplode(lanes) AS (turn, lane)")
            .withColumn("copy", expr(f"int(turn DIV {lanes_per_copy})"))
        )
        # Dynamic partition pruning only applies if this side of the join has its own filter.
        copies = assignments.where(f"turn % {lanes_per_copy} = 0").select(by, "copy")
        copies = broadcast_if_small(copies.withColumn("region", expr(region)), rows)
        routed_messages = messages.join(
            broadcast_if_small(assignments.drop("turn"), rows), [by, "lane"]
        )
        return graphs.join(copies, sorted({by, "region"})), routed_messages

    def _task_count(self, by: str, num_copies: int) -> int:
        num_groups = self.counts[by] * num_copies
        # Use at least two partitions, as Spark would add another shuffle for a single one.
        return max(
            2,
            min(num_groups, task_count(self._spark)),
            num_groups // GROUPS_PER_TASK[by],
        )


def _partition_network(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each tile's valid edges, plus a row for every node it shares with a ``peer`` tile.

    Both directions of a cross-tile road go to the same tile, so only one end becomes a border node.
    """
    owner = """CASE WHEN src_hub = dst_hub THEN least(src_tile, dst_tile)
        WHEN src_hub THEN dst_tile ELSE src_tile END"""
    return (
        filter_valid_edges(nodes.select("node_id", "tile", "hub"), edges)
        .selectExpr(
            "*",
            f"{owner} AS owner",
            "src_tile + dst_tile - owner AS other",
            "if(src_tile = owner, dst, src) AS guest",
        )
        .selectExpr(
            """stack(3,
                owner, src, dst, time_s, length_m, NULL,
                owner, guest, guest, 0L, 0L, other,
                other, guest, guest, 0L, 0L, owner) AS (tile, src, dst, time_s, length_m, peer)"""
        )
        .where("NOT tile <=> peer")
        .groupBy("tile", "src", "dst", "peer", "time_s")
        .agg(expr("min(length_m) AS length_m"))
    )
