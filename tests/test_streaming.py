"""Tests for stream recovery, with duplicate and late-arriving rows across restarts."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from catchment.functions.polygons import RINGS_TYPE
from catchment.session import STREAM_DEFAULTS
from catchment.sources.feeds import read_feed
from catchment.sources.keyed_table import KeyedTable
from catchment.sources.tables import SCHEMAS, Tables
from catchment.streaming.alerts import raise_competitor_alerts
from catchment.streaming.batches import process_available_batches
from catchment.streaming.store_feed import (
    refresh_nearest_stores,
    stream_store_changes,
    track_store_states,
)
from catchment.streaming.visits import track_daily_visits
from tests import brute
from tests.support import box, collect_sorted, table
from tests.test_changes import CHANGES, STORE_SCHEMA, STORES, timestamp_at_hour

# The second batch contains duplicates of rows in the first, as well as out-of-order changes.
FIRST_CHANGES = [CHANGES[1], CHANGES[3], CHANGES[6], CHANGES[7]]
LATER_CHANGES = CHANGES


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends a Parquet file to a table and reads the table as a stream."""

    def append_rows(table_name: str, rows):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        part_file = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(table(spark, SCHEMAS[table_name], rows).toArrow(), part_file)
        return read_feed(Tables(spark, tmp_path), table_name, str(tmp_path), batches=1)

    return append_rows


@contextmanager
def stopping_after_a_write():
    """Fail the stream after a micro-batch is upserted but before it is committed to the checkpoint."""
    original_upsert = KeyedTable.upsert

    def upsert_and_fail(self, version, rows):
        original_upsert(self, version, rows)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


def test_store_states_recover_after_restart(deliver, tmp_path):
    with stopping_after_a_write():
        track_store_states(deliver("store_changes", FIRST_CHANGES), str(tmp_path))
    states = track_store_states(deliver("store_changes", LATER_CHANGES), str(tmp_path))
    assert collect_sorted(states.drop("changed_at")) == [
        (1, True, 1.3, 0, 6, 4),
        (2, False, None, None, 2, 2),
        (5, True, 5, 0, 5, 1),
        (6, False, None, None, 10, 1),
    ]
    assert sorted(pq.read_table(tmp_path / "quarantine")["change_id"].to_pylist()) == [
        3,
        4,
    ]


def test_rerun_after_single_file_feed_grows_matches_fresh_run(spark, tmp_path):
    def run_stream(changes, work_dir: str) -> list:
        changes_df = table(spark, SCHEMAS["store_changes"], changes)
        pq.write_table(changes_df.toArrow(), tmp_path / "store_changes.parquet")
        return collect_sorted(
            stream_store_changes(spark, str(tmp_path), f"{tmp_path}/{work_dir}", 1)
        )

    assert (
        run_stream(FIRST_CHANGES, "kept")
        != run_stream(LATER_CHANGES, "kept")
        == run_stream(LATER_CHANGES, "fresh")
    )


def test_incremental_feature_refresh_matches_full_rebuild(spark, deliver, tmp_path):
    origins = [(str(i), i / 2, 0.1) for i in range(12)]
    inputs = table(spark, "origin_id string, lon double, lat double", origins), table(
        spark, STORE_SCHEMA, STORES
    )

    def refresh(changes) -> dict:
        features = refresh_nearest_stores(
            deliver("store_changes", changes), *inputs, str(tmp_path), 2
        )
        return {
            row["origin_id"]: list(map(tuple, row["nearest"]))
            for row in features.collect()
        }

    def rebuild(stores) -> dict:
        return {
            origin_id: brute.nearest(lon, lat, stores, 2)
            for origin_id, lon, lat in origins
        }

    assert refresh(FIRST_CHANGES) == rebuild([STORES[3]])
    with stopping_after_a_write():
        refresh(LATER_CHANGES)
    assert refresh(FIRST_CHANGES) == rebuild([(1, 1.3, 0), STORES[3], (5, 5, 0)])


def test_daily_totals_exclude_duplicate_and_late_visits(spark, deliver, tmp_path):
    def make_visit(visit_id, lon, spend, event_hour, delay=timedelta(0)):
        return (
            visit_id,
            None,
            1,
            lon,
            0.5,
            spend,
            timestamp_at_hour(event_hour),
            timestamp_at_hour(event_hour) + delay,
        )

    counties = table(
        spark,
        f"county_id string, rings {RINGS_TYPE}",
        [("a", [box(0, 0, 1, 1)]), ("b", [box(1, 0, 2, 1)])],
    )
    late_visit = make_visit(3, 0.5, 7, 0, timedelta(hours=72, microseconds=1))
    first_batch = [
        make_visit(1, 0.5, 100, 23),
        make_visit(2, 1.0, None, 2_400),
        late_visit,
        make_visit(4, None, 7, 0),
    ]
    with stopping_after_a_write():
        track_daily_visits(
            deliver("store_visits", first_batch), counties, str(tmp_path), 72
        )
    second_batch = [
        *first_batch,
        make_visit(5, 0.5, -30, 0, timedelta(hours=72)),
        make_visit(6, 0.5, 1, 24),
    ]
    assert collect_sorted(
        track_daily_visits(
            deliver("store_visits", second_batch), counties, str(tmp_path), 72
        )
    ) == [
        ("a", date(2025, 1, 1), 2, 70),
        ("a", date(2025, 1, 2), 1, 1),
        ("b", date(2025, 4, 11), 1, 0),
    ]
    assert pq.read_table(tmp_path / "late")["visit_id"].to_pylist() == [3]


def test_duplicate_listing_does_not_raise_duplicate_alert(spark, deliver, tmp_path):
    def make_business(business_id, name, lon):
        return business_id, name, "44511001", None, None, lon, 0.0, None

    stores = table(
        spark,
        SCHEMAS["stores"],
        [make_business(1, "Own", 180.0), make_business(2, "Own", 179.999)],
    )
    first_batch = [
        make_business(10, "Rival", -179.999),
        make_business(11, "Own", 180.0),
        make_business(12, "Rival", 179.0),
    ]
    raise_competitor_alerts(
        deliver("businesses", first_batch), stores, str(tmp_path), 1_000
    )
    second_batch = [*first_batch, make_business(13, None, -179.9915)]
    alerts = raise_competitor_alerts(
        deliver("businesses", second_batch), stores, str(tmp_path), 1_000
    )
    assert collect_sorted(alerts) == [
        (10, 1, "Rival", 111),
        (10, 2, "Rival", 222),
        (13, 1, None, 945),
    ]


def test_uses_rocksdb_state_store_and_restores_session_config(spark, deliver, tmp_path):
    session = spark.newSession()
    work_dir = str(tmp_path)
    for key in STREAM_DEFAULTS:
        session.conf.unset(key)
    deliver("store_changes", CHANGES)
    changes = read_feed(Tables(session, tmp_path), "store_changes", work_dir, batches=1)
    process_available_batches(
        changes.dropDuplicates(["change_id"]), work_dir, lambda batch_df, batch_id: None
    )
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/offsets/0").read_text()
    assert [session.conf.get(key, None) for key in STREAM_DEFAULTS] == [None, None]
