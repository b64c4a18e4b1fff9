"""Geometry type checks, measurements and standard geography levels for feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.polygons import orient_rings
from catchment.functions.sql import quote_all, quoted

POINT = "Point"
POLYLINE = "Polyline"
POLYGON = "Polygon"

# The standard geography levels.
LEVELS = (
    "Block Group",
    "Tract",
    "Zip Code",
    "County",
    "Place/City",
    "CBSA",
    "DMA",
    "State",
)


def geometry_kind(df: DataFrame) -> str | None:
    """Infer the geometry type from the column names, or return None if there is no geometry."""
    columns = set(df.columns)
    if "rings" in columns:
        return POLYGON
    if "paths" in columns:
        return POLYLINE
    return POINT if {"lon", "lat"} <= columns else None


def require_kind(df: DataFrame, expected_kind: str, description: str) -> None:
    """Raise ``ValueError`` with the actual geometry type if it is not ``expected_kind``."""
    actual_kind = geometry_kind(df)
    if actual_kind != expected_kind:
        raise ValueError(
            f"{description} needs {expected_kind} geometry but has {actual_kind or 'none'}."
        )


def filter_by_geo_level(geographies: DataFrame, level: str) -> DataFrame:
    """Return the areas at the given standard geography level."""
    if level not in LEVELS:
        raise ValueError(
            f"Unknown geography level {level!r}; choose one of {', '.join(LEVELS)}."
        )
    return geographies.where(f"geo_level = '{level}'")


def normalize_ring_orientation(df: DataFrame) -> DataFrame:
    """Normalise the arbitrary winding order of hand-drawn rings so measurements detect holes."""
    if geometry_kind(df) != POLYGON:
        return df
    return df.withColumn(
        "rings", F.expr(f"if(size(rings) > 1, {orient_rings()}, rings)")
    )


def polygon_edges(
    polygons: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode polygons into edges from (x1, y1) to (x2, y2), with the first vertex as (x0, y0).

    A polygon without rings produces one row with null coordinates.
    """
    starts = [
        f"slice(_ring.{axis}, 1, greatest(0, size(_ring) - 1))"
        for axis in ("lon", "lat")
    ]
    ends = [f"slice(_ring.{axis}, 2, size(_ring))" for axis in ("lon", "lat")]
    quoted_cols = quote_all(passthrough_cols)
    first_vertex = "get(get(rings, 0), 0)"
    return polygons.selectExpr(
        *quoted_cols,
        f"{first_vertex}.lon AS x0",
        f"{first_vertex}.lat AS y0",
        "explode_outer(rings) AS _ring",
    ).selectExpr(
        *quoted_cols,
        "x0",
        "y0",
        f"inline_outer(arrays_zip({', '.join(starts + ends)})) AS (x1, y1, x2, y2)",
    )


def measure_polygons(polygons: DataFrame, id_col: str) -> DataFrame:
    """Compute each polygon's centroid, area, perimeter and bounding box (null without rings).

    Measurements are planar, in degrees, with holes subtracted. The centroid of a zero-area polygon
    falls back to the mean of its vertices.
    """
    require_kind(polygons, POLYGON, "A table to measure")
    # Offset by the first vertex to preserve precision for small polygons far from (0, 0).
    cross_product = "((x2 - x0) * (y1 - y0) - (x1 - x0) * (y2 - y0))"

    def centroid_expr(axis: str) -> str:
        moment = f"sum((({axis}1 - {axis}0) + ({axis}2 - {axis}0)) * {cross_product})"
        return f"coalesce(min({axis}0) + try_divide({moment}, 3 * sum({cross_product})), avg({axis}1))"

    measures = {
        "centre_lon": centroid_expr("x"),
        "centre_lat": centroid_expr("y"),
        "shape_area": f"abs(sum({cross_product})) / 2",
        "shape_length": "sum(hypot(x2 - x1, y2 - y1))",
        "min_lon": "min(x1)",
        "min_lat": "min(y1)",
        "max_lon": "max(x1)",
        "max_lat": "max(y1)",
    }
    return (
        polygon_edges(polygons, [id_col])
        .groupBy(quoted(id_col))
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in measures.items()))
    )


def compute_centroids(df: DataFrame, id_col: str) -> DataFrame:
    """Return each feature's id and centroid ``lon`` and ``lat``. Points keep their coordinates."""
    if geometry_kind(df) == POINT:
        return df.selectExpr(quoted(id_col), "lon", "lat")
    measurements = measure_polygons(df, id_col)
    return measurements.selectExpr(
        quoted(id_col), "centre_lon AS lon", "centre_lat AS lat"
    )
