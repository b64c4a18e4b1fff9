"""Balanced sharding using consistent hashing with virtual nodes and bounded loads.

Keys and each shard's virtual nodes are hashed to positions on a ring. The keys at a position are
assigned to the next shard clockwise with enough free capacity. No shard exceeds its capacity, and
adding a shard moves few keys other than those it takes over. Only the row count per position is
collected to the driver, and the number of positions is fixed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from xxhash import xxh64_intdigest

from catchment.functions.sql import quoted
from catchment.llm.rows import pack_row, unpack_row

RING_SIZE = 2**17
_MIN_LANE_ROWS = 256
_PLAN_SCHEMA = "position bigint, lanes bigint, runs array<struct<rank: bigint, shard: int, slot: bigint>>"


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    key: str = "text",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous 0-based index within the shard.

    Each shard is capped at ``1 + slack`` times the mean row count, rounded up. Without slack,
    shard sizes differ by at most one; with slack, fewer rows move when shards are added.
    Rows with the same ``key`` are co-located unless no shard has capacity left for all of them.

    Every row is assigned, including duplicates. Null is a valid key. ``doc_id`` may be null and is
    only used to order and split rows that share a key. Existing ``shard`` and ``slot`` columns
    are overwritten. ``rows`` is evaluated three times, so it must be deterministic. Empty input
    returns an empty DataFrame. Keys are hashed in full, regardless of length.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be a shard and a virtual node, and no negative slack."
        )
    keyed = pack_row(rows, "doc_id", f"xxhash64({quoted(key)}) AS key").selectExpr(
        "*", f"pmod(key, {RING_SIZE}) AS position"
    )
    position_counts = keyed.groupBy("position").count().toArrow().to_pydict()
    loads = dict(zip(position_counts["position"], position_counts["count"]))
    plan = broadcast(
        _build_assignment_plan(
            rows,
            loads,
            ConsistentHashRing(num_shards, virtual_nodes).place(loads, slack),
        )
    )

    # Salt skewed positions (``lane``), rank within each salt, then offset by earlier salts' counts.
    salted = keyed.join(plan, "position").selectExpr(
        "*", "pmod(xxhash64(doc_id), lanes) AS lane"
    )
    offset_sql = (
        "sum(count) OVER (PARTITION BY position ORDER BY lane) - count AS ahead"
    )
    salt_counts = salted.where("lanes > 1").groupBy("position", "lane").count()
    local_rank_sql = (
        "row_number() OVER (PARTITION BY position, lane ORDER BY key, doc_id) - 1"
    )
    ranked = (
        salted.join(
            broadcast(salt_counts.selectExpr("position", "lane", offset_sql)),
            ["position", "lane"],
            "left",
        )
        .selectExpr("row", "runs", f"coalesce(ahead, 0) + {local_rank_sql} AS rank")
        .selectExpr("*", "array_max(filter(runs, run -> run.rank <= rank)) AS run")
    )
    return unpack_row(ranked, shard="run.shard", slot="run.slot + rank - run.rank")


def write_shards(df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new path, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_assignment_plan(
    rows: DataFrame, loads: Mapping[int, int], runs: Mapping[int, list]
) -> DataFrame:
    """Build one row per occupied position. Salting adds at most ``RING_SIZE / 2`` extra buckets."""
    rows_per_salt = max(_MIN_LANE_ROWS, 2 * sum(loads.values()) / RING_SIZE)
    run_type = pa.struct({"rank": pa.int64(), "shard": pa.int32(), "slot": pa.int64()})
    columns = {
        "position": pa.array(runs, pa.int64()),
        "lanes": pa.array(
            [math.ceil(loads[position] / rows_per_salt) for position in runs],
            pa.int64(),
        ),
        "runs": pa.array(runs.values(), pa.list_(run_type)),
    }
    return rows.sparkSession.createDataFrame(pa.table(columns), _PLAN_SCHEMA)


class ConsistentHashRing:
    """A hash ring of virtual nodes. Each shard's positions are independent of the other shards."""

    def __init__(self, num_shards: int, virtual_nodes: int):
        self._shards = num_shards
        self._nodes = sorted(
            (xxh64_intdigest(f"{shard}/{vnode}".encode()) % RING_SIZE, shard)
            for shard in range(num_shards)
            for vnode in range(virtual_nodes)
        )

    def clockwise(self, position: int) -> Iterator[int]:
        """Yield the shard of each virtual node in clockwise order, starting at ``position``."""
        start = bisect_left(self._nodes, (position,))
        return (self._nodes[i][1] for i in range(start - len(self._nodes), start))

    def place(self, loads: Mapping[int, int], slack: float) -> dict[int, list[tuple]]:
        """Assign each position's rows to shards as runs of (first rank, shard, first slot).

        Positions are assigned in descending order of load, so small ones fill the remaining gaps.
        """
        total = sum(loads.values())
        shards = range(self._shards)
        if slack:
            remaining = [math.ceil((1 + slack) * total / len(shards)) for _ in shards]
        else:
            remaining = [
                total // len(shards) + (shard < total % len(shards)) for shard in shards
            ]
        capacity, runs = remaining.copy(), {}
        for position, load in sorted(
            loads.items(), key=lambda item: (-item[1], item[0])
        ):
            first_fit = next(
                (s for s in self.clockwise(position) if remaining[s] >= load), None
            )
            runs[position], num_assigned = [], 0
            for shard in self.clockwise(position) if first_fit is None else [first_fit]:
                if run_length := min(remaining[shard], load - num_assigned):
                    runs[position].append(
                        (num_assigned, shard, capacity[shard] - remaining[shard])
                    )
                    remaining[shard] -= run_length
                    num_assigned += run_length
                if num_assigned == load:
                    break
        return runs
