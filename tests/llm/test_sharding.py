from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from catchment.llm.sharding import (
    RING_SIZE,
    ConsistentHashRing,
    assign_shards,
    write_shards,
)
from tests.llm import brute
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted, table


def slots_by_shard(assigned_df) -> dict[int, list[int]]:
    slots = defaultdict(list)
    for shard, slot in collect_sorted(assigned_df.select("shard", "slot")):
        slots[shard].append(slot)
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    return slots


def test_shard_sizes_stay_balanced_with_hot_key(tight):
    texts = ["hot"] * 1_000 + [f"text {n // 3}" for n in range(2_003)]
    docs_df = documents(tight, texts)
    assigned_df = assign_shards(docs_df, 7)
    assert sorted(map(len, slots_by_shard(assigned_df).values())) == [429] * 7
    shards_per_text = Counter(
        text for text, _ in assigned_df.select("text", "shard").distinct().collect()
    )
    assert (
        shards_per_text.pop("hot") == 3
        and sum(count > 1 for count in shards_per_text.values()) < 7
    )
    assert collect_sorted(assign_shards(docs_df.repartition(5), 7)) == collect_sorted(
        assigned_df
    )


def test_assigns_keys_to_next_clockwise_shard_with_capacity():
    ring = ConsistentHashRing(5, 8)
    loads = dict.fromkeys(range(0, RING_SIZE, 131), 1)
    capacity = Counter({0: 201, 1: 200, 2: 200, 3: 200, 4: 200})
    for position, [(_, shard, _)] in ring.place(loads, 0).items():
        assert shard == next(
            candidate for candidate in ring.clockwise(position) if capacity[candidate]
        )
        capacity[shard] -= 1
    assert capacity.total() == 0


def test_shard_assignment_matches_brute_force(spark):
    texts = [f"text {n % 400}" for n in range(1_000)]
    assigned_df = assign_shards(
        documents(spark, texts), 8, slack=0.0625, virtual_nodes=16
    )
    expected = brute.assign_ring_shards(texts, 8, 16, RING_SIZE, room=133)
    assert collect_sorted(assigned_df.select("text", "shard").distinct()) == sorted(
        expected.items()
    )
    assert expected != brute.assign_ring_shards(texts, 8, 16, RING_SIZE, room=1_000)


@pytest.mark.parametrize("slack, most_moved", [(0, 0.1), (0.25, 0.035)])
def test_adding_shard_reassigns_few_keys(slack, most_moved):
    loads = dict.fromkeys(range(0, RING_SIZE, 3), 10)
    before, after = (
        ConsistentHashRing(num_shards, 256).place(loads, slack)
        for num_shards in (40, 41)
    )
    moved = sum(before[position][0][1] != after[position][0][1] for position in loads)
    assert 0 < moved / len(loads) < most_moved


def test_edge_case_rows_are_assigned_and_written_in_slot_order(spark, tmp_path):
    docs_df = table(
        spark,
        DOC_SCHEMA,
        [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, None), (None, None)],
    )
    assigned_df = assign_shards(with_conflicting_columns(docs_df), 5)
    assert sorted(map(len, slots_by_shard(assigned_df).values())) == [2, 2, 2, 3, 3]
    assert_columns_preserved(assigned_df, "shard", "slot")
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert pq.read_table(tmp_path / "shards" / "shard=0")["slot"].to_pylist() == [
        0,
        1,
        2,
    ]
    assert assign_shards(docs_df.limit(0), 5).collect() == []
