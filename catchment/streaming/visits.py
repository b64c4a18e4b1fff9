"""Daily visit totals by customer home county."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from catchment.functions.times import MICROS_PER_HOUR, utc_date
from catchment.operators.containment import PolygonIndex
from catchment.operators.enrich import Variable, summarise
from catchment.plans.inputs import RetailData
from catchment.session import run_concurrently
from catchment.sources.feeds import read_feed
from catchment.sources.keyed_table import KeyedTable
from catchment.sources.sinks import write_table
from catchment.sources.workspace import checkpoint, resolve_output_folder
from catchment.streaming.batches import process_available_batches

_KEY_COLUMNS = ["county_id", "visit_date"]
_TOTALS_SCHEMA = "county_id string, visit_date date, visits bigint, spend_cents bigint"
_SUM_VARIABLES = [Variable("visits"), Variable("spend_cents")]


def track_daily_visits(
    visits: DataFrame, counties: DataFrame, folder: str, late_hours: int
) -> DataFrame:
    """Aggregate a stream of visits into ``folder/totals``, and return that table.

    Visits received more than ``late_hours`` after their event time go to ``folder/late`` instead.
    Lateness is computed per row, not from a watermark, so results are independent of arrival order.
    """
    spark = visits.sparkSession
    county_index = PolygonIndex(counties)
    totals = KeyedTable(spark, f"{folder}/totals", _KEY_COLUMNS, _TOTALS_SCHEMA)
    is_late = f"unix_micros(received_at) - unix_micros(visited_at) > {late_hours * MICROS_PER_HOUR}"

    def upsert_totals(batch_df: DataFrame, batch_number: int) -> None:
        on_time_df = batch_df.where(f"NOT ({is_late})").selectExpr(
            "home_lon AS lon",
            "home_lat AS lat",
            f"{utc_date('visited_at')} AS visit_date",
            "1L AS visits",
            "spend_cents",
        )
        incoming_df = checkpoint(
            summarise(
                county_index.join(on_time_df, "half_open"), _KEY_COLUMNS, _SUM_VARIABLES
            )
        )
        existing_df = totals.read(before=batch_number).join(
            incoming_df, _KEY_COLUMNS, "left_semi"
        )
        totals.upsert(
            batch_number,
            summarise(
                incoming_df.unionByName(existing_df), _KEY_COLUMNS, _SUM_VARIABLES
            ),
        )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        write_late_visits = partial(
            write_table,
            batch_df.where(is_late),
            f"{folder}/late",
            f"batch={batch_number}",
        )
        run_concurrently(
            spark, [partial(upsert_totals, batch_df, batch_number), write_late_visits]
        )

    process_available_batches(
        visits.dropDuplicates(["visit_id"]), folder, process_batch
    )
    return totals.read()


def stream_county_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 3,
    late_hours: int = 72,
) -> DataFrame:
    """Join streaming visits to their customers' home counties and maintain daily totals."""
    data = RetailData(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/county_visits"
    visits = read_feed(data, "store_visits", folder, batches)
    return track_daily_visits(
        visits, data.areas("County", "county_id"), folder, late_hours
    )
