"""Demographic enrichment of standard areas, custom polygons and large-radius circles."""

from __future__ import annotations

from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from catchment.operators.enrich import (
    POINT_COUNT,
    POPULATION,
    enrich,
    enrich_like,
    summarise,
)
from catchment.operators.radius import approx_aggregate_within_radius
from catchment.plans.inputs import RetailData
from catchment.session import run_concurrently
from catchment.sources.layers import write_features
from catchment.sources.workspace import resolve_output_folder


def enrich_from_template(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layer: str = "market_areas",
    id_field: str = "aoi_id",
    template_layer: str = "stores",
) -> DataFrame:
    """Enrich a polygon layer with the same variables as a previously enriched template layer.

    Layers are table names in the data directory or Parquet paths. The result is written with its
    geometry to a table named after the layer, e.g. ``market_areas_enriched``.
    """
    data = RetailData(spark, data_dir)
    enriched = enrich_like(
        data.layer(layer, id_field),
        id_field,
        data.layer(template_layer),
        data.demographics,
        data.read("variable_catalog"),
    )
    table_name = f"{PurePosixPath(layer).stem}_enriched"
    return write_features(
        enriched, resolve_output_folder(spark, out_dir), table_name
    ).drop("rings")


def enrich_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every catalog variable for every standard area, from block groups to states."""
    data = RetailData(spark, data_dir)
    geographies = data.read("geographies").select("geo_id", "geo_level", "rings")
    points = data.spread("block_points", data.demographics)
    return enrich(geographies, "geo_id", points, data.variables).drop("rings")


def tract_zip_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a population-weighted crosswalk for mapping features between tracts and ZIP codes."""
    data = RetailData(spark, data_dir)
    levels = ("Tract", "tract_id"), ("Zip Code", "zip_id")
    tract_index, zip_index = run_concurrently(
        spark, [partial(data.area_index, *level) for level in levels]
    )
    residents = data.residents().select("lon", "lat", "population")
    points_by_level = {
        "tract": tract_index.join(residents, "half_open"),
        "zip": zip_index.join(residents, "half_open"),
    }
    tract_zip_points = zip_index.join(points_by_level["tract"], "half_open")
    crosswalk = summarise(
        tract_zip_points, ["tract_id", "zip_id"], [POINT_COUNT, POPULATION]
    )
    for level, points in points_by_level.items():
        area_totals = points.groupBy(f"{level}_id").agg(
            expr(f"sum(population) AS {level}_population")
        )
        crosswalk = crosswalk.join(area_totals, f"{level}_id")
    return crosswalk.selectExpr(
        "tract_id",
        "zip_id",
        "point_count",
        "population",
        *(
            f"try_divide(population, {level}_population) AS {level}_share"
            for level in points_by_level
        ),
    )


def approx_wide_ring_population(
    spark: SparkSession, data_dir: str, radius_m: int = 20_000, error_m: int = 1_000
) -> DataFrame:
    """Estimate the number of residents and workers within a large radius of each origin.

    Each estimate lies between the exact totals for ``radius_m - error_m`` and ``radius_m + error_m``.
    """
    data = RetailData(spark, data_dir)
    columns = ["population", "daytime_workers"]
    return approx_aggregate_within_radius(
        data.origin_centres(), "origin_id", data.residents(), columns, radius_m, error_m
    )
