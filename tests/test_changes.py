from __future__ import annotations

from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq

from catchment.operators.changes import (
    get_changed_sites,
    get_changed_states,
    build_initial_states,
    revise_nearest,
    apply_store_changes,
    build_site_history,
)
from catchment.operators.nearest import with_nearest
from catchment.sources import keyed_table
from catchment.sources.keyed_table import KeyedTable
from catchment.sources.tables import SCHEMAS
from tests import brute
from tests.support import POINT_SCHEMA, add_row_ids, collect_sorted, table

STORE_SCHEMA = "store_id bigint, lon double, lat double"
STORES = [(1, 1.0, 0.0), (2, 2.0, 0.0), (3, None, None), (4, 4.0, 0.0)]


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_change(change_id, store_id, kind, lon, hour) -> tuple:
    return (
        change_id,
        store_id,
        kind,
        lon,
        0.0,
        timestamp_at_hour(hour),
        timestamp_at_hour(999),
    )


CHANGES = [
    make_change(9, 1, "move", 1.1, 1),
    make_change(8, 1, "move", 1.2, 2),
    make_change(8, 1, "move", 1.2, 2),
    make_change(7, 1, "close", None, 30),
    make_change(6, 1, "open", 1.3, 80),
    make_change(1, 2, "move", 2.1, 5),
    make_change(2, 2, "close", None, 5),
    make_change(3, 4, "move", None, 5),
    make_change(4, 4, "Close", None, 5),
    make_change(5, 5, "move", 5.0, 5),
    make_change(10, 6, "close", None, 5),
]


def test_applies_latest_valid_change_per_store(spark):
    stores_df = table(spark, STORE_SCHEMA, STORES)
    changes_df = table(spark, SCHEMAS["store_changes"], CHANGES)
    assert collect_sorted(apply_store_changes(stores_df, changes_df)) == [
        (1, 1.3, 0),
        *STORES[2:],
        (5, 5, 0),
    ]
    states_df = get_changed_states(build_initial_states(stores_df), changes_df)
    assert collect_sorted(states_df.select("store_id", "is_open")) == [
        (1, True),
        (2, False),
        (5, True),
        (6, False),
    ]
    assert get_changed_states(states_df, changes_df).isEmpty()
    assert get_changed_states(states_df, changes_df.where("change_id = 1")).isEmpty()


def test_history_has_one_site_per_open_store_at_each_timestamp(spark):
    history_df = build_site_history(
        table(spark, STORE_SCHEMA, STORES),
        table(spark, SCHEMAS["store_changes"], CHANGES),
    )
    sites = history_df.collect()
    expected = {
        0: [1, 2, 4],
        1: [1.1, 2, 4],
        2: [1.2, 2, 4],
        5: [1.2, 4, 5],
        30: [4, 5],
        80: [1.3, 4, 5],
    }
    for hour, lons in expected.items():
        epoch_micros = int(timestamp_at_hour(hour).timestamp()) * 1_000_000
        assert (
            sorted(
                site.lon for site in sites if site.since <= epoch_micros <= site.until
            )
            == lons
        )


def test_incremental_update_searches_only_affected_points_and_matches_full_recompute(
    either,
):
    points = add_row_ids(brute.make_edge_case_points(np.random.default_rng(1), 800))
    before = add_row_ids(brute.make_edge_case_points(np.random.default_rng(2), 400))
    after = [*before[:260], *before[261:], (260, 120.0, 89.99), (999, -179.99, -45.0)]
    old_df, new_df = (table(either, STORE_SCHEMA, stores) for stores in (before, after))
    nearest_df = with_nearest(
        table(either, POINT_SCHEMA, points), old_df, "store_id", 3
    ).checkpoint()
    searched_ids = set()

    def search(affected_df):
        searched_ids.update(row.id for row in affected_df.collect())
        return with_nearest(affected_df, new_df, "store_id", 3)

    sites_df = get_changed_sites(
        old_df, new_df, new_df.where("store_id IN (260, 999)"), "store_id"
    )
    revised_df = revise_nearest(nearest_df, sites_df, search, 3).select(
        "id", "nearest", "changed"
    )
    neighbours = [
        [brute.nearest(*point[1:], stores, 3) for stores in (before, after)]
        for point in points
    ]
    assert collect_sorted(revised_df) == [
        (n, new, new != old) for n, (old, new) in enumerate(neighbours)
    ]
    assert searched_ids == {n for n, (old, new) in enumerate(neighbours) if new != old}


def test_keyed_table_reads_only_committed_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "UPSERTS_PER_SNAPSHOT", 2)
    schema = "key int, value string"
    target_table = KeyedTable(spark, str(tmp_path), ["key"], schema)
    assert target_table.read().collect() == []
    versions = [
        [(1, "a"), (2, "a"), (3, "a")],
        [(2, "b"), (4, "b")],
        [(2, None)],
        [(3, "d")],
        [(1, "e")],
    ]
    for version, rows in enumerate(versions):
        target_table.upsert(version, table(spark, schema, rows))
    assert collect_sorted(target_table.read(before=3)) == [
        (1, "a"),
        (2, None),
        (3, "a"),
        (4, "b"),
    ]
    assert collect_sorted(target_table.read()) == [
        (1, "e"),
        (2, None),
        (3, "d"),
        (4, "b"),
    ]
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert target_table.next_version() == 4
    assert collect_sorted(target_table.read()) == [
        (1, "a"),
        (2, None),
        (3, "d"),
        (4, "b"),
    ]
