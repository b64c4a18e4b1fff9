"""Alerts for competitors that appear close to the brand's stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchment.operators.businesses import find_competitors
from catchment.operators.radius import pairs_within
from catchment.sources.feeds import read_feed
from catchment.sources.tables import Tables
from catchment.sources.workspace import resolve_output_folder
from catchment.streaming.batches import run_available_now


def raise_competitor_alerts(
    listings: DataFrame, stores: DataFrame, folder: str, radius_m: int
) -> DataFrame:
    """Append an alert to ``folder/alerts`` for each pair of streamed competitor and nearby store.

    Only competitors are kept in the deduplication state. The file sink commits each batch once.
    """
    competitors = (
        find_competitors(listings, stores)
        .selectExpr("business_id", "coname AS comp_brand_name", "lon", "lat")
        .dropDuplicates(["business_id"])
    )
    alerts = pairs_within(
        stores.select("store_id", "lon", "lat"), competitors, radius_m
    ).select("business_id", "store_id", "comp_brand_name", "distance_m")
    spark = listings.sparkSession
    path = f"{folder}/alerts"
    run_available_now(
        spark, alerts.writeStream.format("parquet").option("path", path), folder
    )
    return spark.read.schema(alerts.schema).parquet(path)


def stream_competitor_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 3,
    radius_m: int = 1_000,
) -> DataFrame:
    """Raise an alert when an incoming listing is a competitor near one of the brand's stores."""
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/competitor_alerts"
    listings = read_feed(tables, "businesses", folder, batches)
    return raise_competitor_alerts(listings, tables.read("stores"), folder, radius_m)
