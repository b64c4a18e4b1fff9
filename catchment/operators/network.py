"""Road network validation, and connected components for arbitrary graphs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from catchment.functions.sql import quote_all
from catchment.kernels.arrays import rebatch
from catchment.kernels.roads import local_roots
from catchment.operators.joins import lookup_join
from catchment.session import MAX_PASSES, TILE_ROWS, NotConverged
from catchment.sources.workspace import write_scratch

_POSITIVE_COSTS = "time_s > 0 AND length_m > 0"
# A link is just two ids, so a task can hold many more links than points.
_LINKS_PER_TILE_ROW = 20


def with_invalid_edge_reason(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``reason`` an edge is invalid: 'unknown node', 'loop', 'bad cost', or null if valid."""
    columns = quote_all(edges.columns)
    for endpoint in ("src", "dst"):
        edges = edges.join(
            nodes.selectExpr(f"node_id AS {endpoint}", f"true AS _{endpoint}"),
            endpoint,
            "left",
        )
    return edges.selectExpr(
        *columns,
        f"""CASE
            WHEN _src IS NULL OR _dst IS NULL THEN 'unknown node'
            WHEN src = dst THEN 'loop'
            WHEN ({_POSITIVE_COSTS}) IS NOT TRUE THEN 'bad cost' END AS reason""",
    )


def filter_valid_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the valid edges, with any node attributes added as src_* and dst_* columns."""
    attribute_cols = [name for name in nodes.columns if name != "node_id"]
    edges = edges.where(f"src != dst AND {_POSITIVE_COSTS}")
    for endpoint in ("src", "dst"):
        endpoint_nodes = nodes.selectExpr(
            f"node_id AS {endpoint}",
            *(f"{name} AS {endpoint}_{name}" for name in attribute_cols),
        )
        edges = lookup_join(edges, endpoint_nodes, [endpoint], "inner")
    return edges


def deduplicate_edges(valid_edges: DataFrame) -> DataFrame:
    """Count parallel edges and keep the fastest, breaking ties by length and then by edge id."""
    return (
        valid_edges.groupBy("src", "dst")
        .agg(
            expr("min(struct(time_s, length_m, edge_id)) AS best"),
            expr("count(*) AS parallel_count"),
        )
        .selectExpr(
            "src",
            "dst",
            "best.edge_id",
            "best.time_s",
            "best.length_m",
            "parallel_count",
        )
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected links (``a``, ``b``) with its component's ``root``.

    Each task computes the components of its own links. Nodes shared between tasks link those
    local roots into a much smaller graph, which is solved the same way. Convergence is fastest
    when neighbouring links are in the same partition.
    """
    spark = links.sparkSession
    links_per_task = _LINKS_PER_TILE_ROW * TILE_ROWS.of(spark)
    levels, link_count = [], math.inf
    while link_count:
        if len(levels) == MAX_PASSES.of(spark):
            raise NotConverged(
                f"The pieces were still merging after {len(levels)} passes."
            )
        local_components, _ = write_scratch(
            _merge_local_components(links, links_per_task, salt=len(levels))
        )
        if link_count < links_per_task:
            levels.append(local_components.select("node", "root"))
            break
        levels.append(
            local_components.groupBy("node").agg(expr("min_by(root, priority) AS root"))
        )
        root_links = (
            local_components.selectExpr("node", "root AS a")
            .join(levels[-1], "node")
            .where("a != root")
        )
        links, metrics = write_scratch(
            root_links.selectExpr("a", "root AS b").distinct()
        )
        link_count = metrics["rows"]
        links = links.repartitionByRange(link_count // links_per_task + 1, "a", "b")

    roots = levels.pop()
    for level in reversed(levels):
        merged = level.join(
            roots.selectExpr("node AS root", "root AS merged"), "root", "left"
        )
        roots = merged.selectExpr("node", "coalesce(merged, root) AS root")
    return roots


def _merge_local_components(
    links: DataFrame, links_per_task: int, salt: int
) -> DataFrame:
    def merge_partition(batches):
        for chunk in rebatch(batches, links_per_task):
            yield from local_roots(chunk, salt).to_batches()

    return links.select("a", "b").mapInArrow(
        merge_partition, "node bigint, root bigint, priority bigint"
    )


def road_pieces(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the id (lowest node id) and size of each node's weakly connected component."""
    node_cells = nodes.selectExpr("node_id", "floor(lat) * 1000 + floor(lon) AS square")
    links = filter_valid_edges(node_cells, edges).selectExpr(
        "src AS a", "dst AS b", "src_square"
    )
    roots = connected_components(links.hint("rebalance", "src_square"))
    node_roots = nodes.join(roots, expr("node_id = node"), "left").selectExpr(
        "node_id", "coalesce(root, node_id) AS root"
    )
    components = node_roots.groupBy("root").agg(
        expr("min(node_id) AS component_id"), expr("count(*) AS component_size")
    )
    return lookup_join(node_roots, components, ["root"]).select(
        "node_id", "component_id", "component_size"
    )
