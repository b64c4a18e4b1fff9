"""Ingestion, validation, reprojection and export of user-uploaded layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from catchment.functions.polygons import bounds, vertex_count
from catchment.operators.enrich import (
    HOUSEHOLDS,
    POINT_COUNT,
    POPULATION,
    enrich_drawn_areas,
)
from catchment.operators.export import (
    COMPETITION,
    LOCATION,
    ORIGINS,
    Layer,
    StandardTable,
    export_layers,
    report_ids,
)
from catchment.operators.features import POLYGON
from catchment.operators.shapes import (
    describe_layers,
    parse_shapes,
    to_wgs84,
    with_shape_status,
)
from catchment.plans.inputs import RetailData
from catchment.session import run_concurrently
from catchment.sources.sinks import write_table
from catchment.sources.workspace import checkpoint, resolve_output_folder

STORE_LAYER = "planned_stores"
COMPETITOR_LAYER = "competitor_survey"
ORIGIN_LAYER = "trade_areas"


def _load_shapes_with_status(data: RetailData, layer: str | None = None) -> DataFrame:
    return with_shape_status(
        parse_shapes(data.uploads(layer)), data.read("coordinate_systems")
    )


def ingest_uploaded_shapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw geometry JSON into a feature table and quarantine invalid shapes.

    Valid shapes are written to ``uploaded_shapes`` in their source coordinate system, and invalid
    ones to ``uploaded_shapes_quarantine`` with their status and raw JSON. Returns a summary of
    each shape, read back from both tables.
    """
    folder = resolve_output_folder(spark, out_dir)
    shapes = _load_shapes_with_status(RetailData(spark, data_dir))
    shapes = checkpoint(
        shapes.withColumn("shape_json", expr("if(status = 'ok', NULL, shape_json)"))
    )
    valid_df = shapes.where("status = 'ok'").drop("shape_json", "status")
    invalid_df = shapes.where("status != 'ok'").drop("parts")
    valid_df, invalid_df = run_concurrently(
        spark,
        [
            lambda: write_table(valid_df, folder, "uploaded_shapes"),
            lambda: write_table(invalid_df, folder, "uploaded_shapes_quarantine"),
        ],
    )
    summary_df = valid_df.selectExpr(
        "objectid",
        "'ok'",
        "kind",
        "wkid",
        vertex_count("parts"),
        *bounds("parts", "x", "y"),
    ).toDF(
        "objectid",
        "status",
        "kind",
        "wkid",
        "vertex_count",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
    )
    return summary_df.unionByName(
        invalid_df.select("objectid", "status", "kind", "wkid"),
        allowMissingColumns=True,
    )


def validate_layer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded layer's IDs and report which layers would fail a strict export."""
    return report_ids(RetailData(spark, data_dir).uploads(), "feature_id", "layer_name")


def layer_geometry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each layer's geometry, coordinate systems and suitability as an area of interest."""
    return describe_layers(
        parse_shapes(RetailData(spark, data_dir).uploads()), "layer_name"
    )


def reproject_to_wgs84(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reproject valid shapes from their source projection and datum to WGS84, one row per vertex.

    Shapes with a missing or unknown coordinate system are written to ``unknown_wkid``.
    """
    data = RetailData(spark, data_dir)
    shapes = checkpoint(
        _load_shapes_with_status(data).drop("shape_json", "feature_name")
    )
    unknown_wkid_df = shapes.where("status = 'unknown_wkid'").drop("parts", "status")
    write_table(unknown_wkid_df, resolve_output_folder(spark, out_dir), "unknown_wkid")
    valid_df = shapes.where("status = 'ok'").select("objectid", "wkid", "parts")
    return (
        to_wgs84(valid_df, data.read("coordinate_systems"))
        .selectExpr("objectid", "posexplode(parts) AS (ring, part)")
        .selectExpr("objectid", "ring", "posexplode(part) AS (position, vertex)")
        .selectExpr(
            "objectid", "ring + 1 AS ring_no", "position + 1 AS vertex_no", "vertex.*"
        )
    )


def export_uploads(
    data: RetailData,
    folder: str,
    store_layer: str = STORE_LAYER,
    competitor_layer: str = COMPETITOR_LAYER,
    origin_layer: str = ORIGIN_LAYER,
    strict: bool = False,
) -> dict[StandardTable, DataFrame]:
    """Export the named uploaded layers. An empty layer name skips that table."""

    def load_layer(name: str) -> Layer | None:
        return Layer(data.uploads(name), "feature_id", "feature_name") if name else None

    return export_layers(
        folder,
        locations=load_layer(store_layer),
        competitors=load_layer(competitor_layer),
        origins=load_layer(origin_layer),
        systems=data.read("coordinate_systems"),
        strict=strict,
    )


def export_for_ml(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_layer: str = STORE_LAYER,
    competitor_layer: str = COMPETITOR_LAYER,
    origin_layer: str = ORIGIN_LAYER,
    strict: bool = False,
) -> DataFrame:
    """Validate, reproject and map three uploaded layers to the standard training tables.

    An empty layer name skips that table. Invalid rows are quarantined; with ``strict``, they fail
    the export before anything is written. Returns a summary of each exported feature, read back
    from the output.
    """
    if not (store_layer or competitor_layer or origin_layer):
        raise ValueError("Name at least one layer to export.")
    data = RetailData(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    exported = export_uploads(
        data, folder, store_layer, competitor_layer, origin_layer, strict
    )
    point_exprs = ["1", "lon", "lat", "lon", "lat"]
    extents = {
        LOCATION: point_exprs,
        COMPETITION: point_exprs,
        ORIGINS: [vertex_count(), *bounds()],
    }
    summary_df = None
    for table_spec, df in exported.items():
        table_summary = df.selectExpr(
            f"'{table_spec.name}'",
            table_spec.id_col,
            table_spec.name_col or "string(NULL)",
            *extents[table_spec],
        )
        summary_df = (
            table_summary if summary_df is None else summary_df.union(table_summary)
        )
    return summary_df.toDF(
        "out_table",
        "feature_id",
        "comp_brand_name",
        "vertex_count",
        "min_lon",
        "min_lat",
        "max_lon",
        "max_lat",
    )


def enrich_uploaded_trade_areas(
    spark: SparkSession, data_dir: str, layer: str = ORIGIN_LAYER
) -> DataFrame:
    """Count the residents of hand-drawn areas uploaded as JSON in mixed coordinate systems."""
    data = RetailData(spark, data_dir)
    polygons = _load_shapes_with_status(data, layer).where(
        f"status = 'ok' AND kind = '{POLYGON}'"
    )
    areas = to_wgs84(polygons.drop("shape_json"), data.read("coordinate_systems"))
    areas = checkpoint(areas.selectExpr("objectid", "feature_id", "parts AS rings"))
    variables = [POINT_COUNT, POPULATION, HOUSEHOLDS]
    return enrich_drawn_areas(areas, data.residents(), variables).drop("rings")
