"""Process the store change feed, which contains late, duplicate and out-of-order events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from catchment.operators.changes import (
    get_changed_sites,
    get_changed_states,
    build_initial_states,
    get_invalid_changes,
    get_latest_states,
    revise_nearest,
    get_valid_changes,
)
from catchment.operators.joins import semi_join
from catchment.operators.nearest import with_nearest
from catchment.operators.ranking import explode_nearest
from catchment.plans.inputs import RetailData
from catchment.session import run_concurrently
from catchment.sources.feeds import read_feed
from catchment.sources.keyed_table import KeyedTable
from catchment.sources.sinks import write_table
from catchment.sources.workspace import resolve_output_folder
from catchment.streaming.batches import process_available_batches

_STATE_SCHEMA = (
    "store_id bigint, is_open boolean, lon double, lat double, last_change_id bigint,"
    " change_count bigint, changed_at timestamp"
)
_FEATURE_SCHEMA = (
    "origin_id string, lon double, lat double,"
    " nearest array<struct<distance_m: bigint, store_id: bigint>>"
)


def track_store_states(changes: DataFrame, folder: str) -> DataFrame:
    """Upsert a stream of changes into ``folder/store_states``, and return that table.

    Invalid changes are written to ``folder/quarantine``.
    """
    spark = changes.sparkSession
    table = KeyedTable(spark, f"{folder}/store_states", ["store_id"], _STATE_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        incoming_df = get_valid_changes(batch_df).selectExpr("*", "1L AS change_count")
        existing_df = semi_join(
            table.read(before=batch_number), incoming_df, ["store_id"]
        )
        merged_df = get_latest_states(
            incoming_df.unionByName(existing_df), change_count="sum(change_count)"
        )
        run_concurrently(
            spark,
            [
                partial(table.upsert, batch_number, merged_df),
                partial(
                    write_table,
                    get_invalid_changes(batch_df),
                    f"{folder}/quarantine",
                    f"batch={batch_number}",
                ),
            ],
        )

    # Changes can arrive arbitrarily late, so no watermark can safely evict deduplication state.
    process_available_batches(
        changes.dropDuplicates(["change_id"]), folder, upsert_batch
    )
    return table.read()


def refresh_nearest_stores(
    changes: DataFrame, origins: DataFrame, stores: DataFrame, folder: str, k: int
) -> DataFrame:
    """Incrementally update ``folder/nearest_stores`` from a change stream, and return that table.

    Each batch upserts only the changed stores and the origins whose nearest stores changed.
    """
    spark = changes.sparkSession
    initial_states = build_initial_states(stores.select("store_id", "lon", "lat"))
    states = KeyedTable(spark, f"{folder}/stores", ["store_id"], initial_states.schema)
    features = KeyedTable(
        spark, f"{folder}/nearest_stores", ["origin_id"], _FEATURE_SCHEMA
    )
    if not features.next_version():
        states.upsert(0, initial_states)
        features.upsert(0, with_nearest(origins, stores, "store_id", k))

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        changed_states = states.upsert(
            batch_number, get_changed_states(states.read(before=batch_number), batch_df)
        )
        open_before, open_after = (
            states.read(before=version).where("is_open")
            for version in (batch_number, batch_number + 1)
        )
        changed_sites = get_changed_sites(
            open_before, open_after, changed_states, "store_id"
        )
        find_nearest = partial(
            with_nearest, targets=open_after, target_id="store_id", k=k
        )
        updated_df = revise_nearest(
            features.read(before=batch_number), changed_sites, find_nearest, k
        )
        features.upsert(batch_number, updated_df.where("changed"))

    process_available_batches(changes, folder, process_batch)
    return features.read()


def stream_store_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain a table of each store's latest state from the change feed."""
    folder = f"{resolve_output_folder(spark, out_dir)}/store_changes"
    changes = read_feed(RetailData(spark, data_dir), "store_changes", folder, batches)
    return track_store_states(changes, folder).drop("changed_at")


def stream_nearest_store_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 3,
    store_count: int = 6,
) -> DataFrame:
    """Maintain each origin's nearest stores from the change feed."""
    data = RetailData(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/nearest_{store_count}_stores"
    changes = read_feed(data, "store_changes", folder, batches)
    features = refresh_nearest_stores(
        changes, data.origin_centres(), data.stores(), folder, store_count
    )
    return explode_nearest(features).selectExpr(
        "origin_id", "dest_rank", "store_id AS dest_id", "distance_m"
    )
