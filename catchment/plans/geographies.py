"""Jobs that select, measure and overlay standard geographies, and mask the area of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from catchment.functions.polygons import (
    area,
    has_rings,
    length,
    orient_rings,
    ring_count,
    vertex_count,
)
from catchment.functions.sql import compute_once, quoted
from catchment.operators.containment import select_by_centre
from catchment.operators.features import (
    LEVELS,
    POLYGON,
    measure_polygons,
    require_kind,
    filter_by_geo_level,
)
from catchment.operators.overlay import (
    WORLD_AREA,
    erase,
    measure_union,
    build_world_mask,
    build_world_strips,
)
from catchment.plans.inputs import ORIGIN_LEVEL, RetailData
from catchment.sources.layers import write_features
from catchment.sources.workspace import checkpoint, resolve_output_folder

# A remainder below this fraction of the original area is a sliver and is reported as zero.
SLIVER_SHARE = 1e-6
# Sliver threshold for territories and their holes, in square degrees (about ten square metres).
MIN_TERRITORY_AREA = 1e-9
WORLD = "World"


def standard_geography_layer(
    spark: SparkSession, data_dir: str, level: str = "Tract", layers_dir: str = ""
) -> DataFrame:
    """Register one geography level, with its geometry, as a temporary view named after the level.

    Returns the layer's areas with their ring and vertex counts. If ``layers_dir`` is set, they
    are read from that level's partition of the geographies table saved there.
    """
    layer = filter_by_geo_level(
        RetailData(spark, layers_dir or data_dir).read("geographies"), level
    )
    layer.createOrReplaceTempView(quoted(level))
    return layer.selectExpr(
        "geo_id",
        "geo_name",
        f"{ring_count()} AS ring_count",
        f"{vertex_count()} AS vertex_count",
    )


def geography_in_aoi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    level: str = ORIGIN_LEVEL,
    aoi_layer: str = "",
    layers_dir: str = "",
) -> DataFrame:
    """Write the areas of one level whose centre lies in the area of interest, without clipping.

    If ``layers_dir`` is set, they are read from the part of the saved level around that area.
    """
    data = RetailData(spark, data_dir)
    areas = filter_by_geo_level(
        data.around_aoi("geographies", layers_dir, aoi_layer), level
    )
    selected = select_by_centre(areas, "geo_id", data.aoi(aoi_layer))
    return write_features(
        selected, resolve_output_folder(spark, out_dir), "geography_in_aoi"
    ).selectExpr(
        "geo_id",
        "geo_name",
        f"{vertex_count()} AS vertex_count",
        f"{area()} AS shape_area",
    )


def geography_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each standard geography's centroid, area, perimeter and bounding box, in degrees."""
    return measure_polygons(RetailData(spark, data_dir).read("geographies"), "geo_id")


def aoi_mask(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, aoi_layer: str = ""
) -> DataFrame:
    """Write a mask of the world minus the area of interest, for dimming the rest of a map.

    Returns the saved mask's area, the erased area and the mask's perimeter.
    """
    mask = build_world_mask(RetailData(spark, data_dir).aoi_polygons(aoi_layer))
    parts = mask.selectExpr(
        "*", f"{area()} AS shape_area", f"{length()} AS shape_length"
    )
    saved = write_features(parts, resolve_output_folder(spark, out_dir), "aoi_mask")
    return measure_union(saved).selectExpr(
        "double(area) AS shape_area",
        f"double({WORLD_AREA} - area) AS erased_area",
        "outline AS shape_length",
    )


def erase_markets_from_tracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the part of each tract that lies outside all market areas, and return its area."""
    data = RetailData(spark, data_dir)
    tracts = data.areas("Tract", "geo_id").where(has_rings())
    parts = erase(tracts, "geo_id", data.read("market_areas"))
    saved = write_features(
        parts, resolve_output_folder(spark, out_dir), "tracts_outside_markets"
    )
    remaining_areas = saved.groupBy("geo_id").agg(expr(f"sum({area()}) AS rest"))
    return (
        tracts.selectExpr("geo_id", f"{area()} AS shape_area")
        .join(remaining_areas, "geo_id", "left")
        .selectExpr(
            "geo_id",
            "shape_area",
            f"if(rest >= {SLIVER_SHARE} * shape_area, least(rest, shape_area), 0)"
            " AS remaining_area",
        )
    )


def territories_outside_markets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    erase_from: str = "DMA",
    id_field: str = "dma_id",
    aoi_layer: str = "",
) -> DataFrame:
    """Erase the market areas from each media market and write one polygon per connected territory.

    ``erase_from`` is a standard level, 'World' for the mask's full extent, or any polygon layer
    with an ``id_field`` column. Each area's territories are numbered by descending size, with ties
    broken west to east, then south to north. They are written to ``territories`` with their holes,
    area and true perimeter, and can be enriched or used as an area of interest.
    """
    data = RetailData(spark, data_dir)
    erase_polygons = data.aoi_polygons(aoi_layer)
    require_kind(erase_polygons, POLYGON, "The area of interest")
    if erase_from == WORLD:
        areas = build_world_strips(spark).selectExpr(f"'{WORLD}' AS area_id", "rings")
    elif erase_from in LEVELS:
        areas = data.areas(erase_from, "area_id")
    else:
        layer = data.layer(erase_from, id_field, "rings")
        areas = layer.selectExpr(
            f"{quoted(id_field)} AS area_id", compute_once(rings=orient_rings())
        )
    parts = checkpoint(
        erase(areas, "area_id", erase_polygons, min_area=MIN_TERRITORY_AREA).selectExpr(
            "*", "monotonically_increasing_id() AS piece", f"{area()} AS shape_area"
        )
    )
    # Window over only the IDs and sort keys because of skew: one area may have most territories.
    sort_keys = "round(shape_area, 14) DESC, rings[0][0].lon, array_min(rings[0].lat), rings[0][0].lat"
    territory_numbers = parts.selectExpr(
        "piece",
        f"row_number() OVER (PARTITION BY area_id ORDER BY {sort_keys}) AS territory_no",
    )
    territories = parts.join(territory_numbers, "piece").selectExpr(
        f"area_id AS {quoted(id_field)}",
        "territory_no",
        f"{ring_count()} - 1 AS hole_count",
        "shape_area",
        f"{length()} AS shape_length",
        "rings",
    )
    return write_features(
        territories, resolve_output_folder(spark, out_dir), "territories"
    )
