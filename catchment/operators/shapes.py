"""JSON parsing, validation and WGS84 reprojection of uploaded shapes.

A parsed shape has a ``kind``, a ``wkid`` and ``parts``: its rings, paths or single point, as
arrays of ``struct<x, y>`` in its source coordinate system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.polygons import orient_rings
from catchment.functions.projections import SYSTEM_CONSTANTS, parts_to_wgs84
from catchment.functions.sql import quote_all, compute_once, quoted
from catchment.operators.features import POINT, POLYGON, POLYLINE

WGS84_WKID = 4326

_JSON_TYPE = (
    "array<struct<x: double, y: double, rings: array<array<array<double>>>,"
    " paths: array<array<array<double>>>, spatialReference: string, last: boolean>>"
)

# Expressions that convert WGS84 ``parts`` to the columns of each geometry type.
GEOMETRY_FROM_PARTS = {
    POINT: ["get(get(parts, 0), 0).lon AS lon", "get(get(parts, 0), 0).lat AS lat"],
    POLYLINE: ["parts AS paths"],
    POLYGON: ["parts AS rings"],
}


def parse_shapes(df: DataFrame, json_col: str = "shape_json") -> DataFrame:
    """Parse shape JSON into ``kind``, ``wkid`` and ``parts``. All are null for malformed input.

    A shape is a JSON object with numeric ``x`` and ``y``, ``rings`` or ``paths``, and an optional
    ``spatialReference`` with a ``wkid``. Nothing is repaired or coerced.
    """
    # The parser stops at the end of the first value. Wrapping the text as the first of exactly two
    # array elements makes trailing content detectable.
    wrapped_json = f"concat('[', {quoted(json_col)}, ', {{\"last\": true}}]')"
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    parsed = df.selectExpr(
        "*", compute_once(_json=f"from_json({wrapped_json}, '{_JSON_TYPE}', {options})")
    )

    def has_valid_vertices(lines: str) -> str:
        return f"forall(flatten({lines}), v -> get(v, 0) + get(v, 1) IS NOT NULL)"

    kind = f"""CASE
        WHEN (size(_json) = 2 AND get(_json, 1).last) IS NOT TRUE THEN NULL
        WHEN get(_json, 0).x + get(_json, 0).y IS NOT NULL THEN '{POINT}'
        WHEN {has_valid_vertices("get(_json, 0).rings")} THEN '{POLYGON}'
        WHEN {has_valid_vertices("get(_json, 0).paths")} THEN '{POLYLINE}' END"""
    lines = f"""CASE kind
        WHEN '{POINT}' THEN array(array(array(get(_json, 0).x, get(_json, 0).y)))
        WHEN '{POLYGON}' THEN get(_json, 0).rings
        WHEN '{POLYLINE}' THEN get(_json, 0).paths END"""
    wkid = "from_json(get(_json, 0).spatialReference, 'wkid bigint').wkid"
    vertex = "named_struct('x', v[0], 'y', v[1])"
    return parsed.selectExpr("*", compute_once(kind=kind)).selectExpr(
        *quote_all(df.columns),
        "kind",
        compute_once(
            wkid=f"if(kind IS NULL, NULL, {wkid})",
            parts=f"transform({lines}, line -> transform(line, v -> {vertex}))",
        ),
    )


def points_from_xy(df: DataFrame, x_col: str, y_col: str, wkid: int) -> DataFrame:
    """Add ``kind``, ``wkid`` and ``parts`` from x and y columns in a single coordinate system."""
    x = f"double({quoted(x_col)})"
    y = f"double({quoted(y_col)})"
    shape_exprs = {
        "kind": f"'{POINT}'",
        "wkid": f"{wkid:d}L",
        "parts": f"array(array(named_struct('x', {x}, 'y', {y})))",
    }
    is_valid = f"nanvl({x} + {y}, NULL) IS NOT NULL"
    return df.selectExpr(
        "*",
        *(
            f"if({is_valid}, {expr}, NULL) AS {name}"
            for name, expr in shape_exprs.items()
        ),
    )


def with_shape_status(shapes: DataFrame, crs_lookup: DataFrame) -> DataFrame:
    """Add ``status``: 'unreadable', 'unknown_wkid', 'incomplete' or 'ok', whichever applies first.

    A complete shape has at least one part. Its rings must be closed with at least 4 vertices, and
    its paths must have at least 2.
    """
    has_invalid_part = f"""exists(parts, part -> CASE kind
        WHEN '{POLYGON}' THEN size(part) < 4 OR get(part, 0) != try_element_at(part, -1)
        WHEN '{POLYLINE}' THEN size(part) < 2
        ELSE false END)"""
    return shapes.join(
        crs_lookup.selectExpr("wkid", "true AS _known"), "wkid", "left"
    ).selectExpr(
        *quote_all(shapes.columns),
        f"""CASE
            WHEN kind IS NULL THEN 'unreadable'
            WHEN _known IS NULL THEN 'unknown_wkid'
            WHEN size(parts) = 0 OR {has_invalid_part} THEN 'incomplete'
            ELSE 'ok' END AS status""",
    )


def to_wgs84(shapes: DataFrame, crs_lookup: DataFrame) -> DataFrame:
    """Reproject ``parts`` to arrays of WGS84 ``struct<lon, lat>``, using the first datum shift.

    WGS84 shapes keep their exact values. A missing or unknown coordinate system never defaults to
    WGS84: the shape's parts become null.
    """
    for constants in SYSTEM_CONSTANTS:
        crs_lookup = crs_lookup.selectExpr("*", compute_once(**constants))
    passthrough_cols = quote_all(name for name in shapes.columns if name != "parts")
    # Pack the shape columns into a struct to avoid name collisions with the CRS columns.
    packed = shapes.selectExpr(
        f"struct({', '.join(passthrough_cols)}) AS _kept", "wkid", "parts AS _parts"
    )
    reprojected = f"if(projection IS NULL, NULL, {parts_to_wgs84('_parts')})"
    return packed.join(crs_lookup, "wkid", "left").selectExpr(
        "_kept.*", compute_once(parts=reprojected)
    )


def to_validated_polygons(
    shapes: DataFrame, crs_lookup: DataFrame, layer_label: str
) -> DataFrame:
    """Validate a layer of parsed shapes and return WGS84 ``rings`` in standard winding order.

    Raises ``ValueError`` if any shape is unreadable, not a polygon, incomplete or in an unknown
    coordinate system, since dropping it would silently shrink the area.
    """
    errors = (
        with_shape_status(shapes, crs_lookup)
        .selectExpr(f"if(kind != '{POLYGON}', kind, status) AS fault")
        .where("fault != 'ok'")
    )
    if error_counts := sorted(errors.groupBy("fault").count().collect()):
        error_summary = " and ".join(
            f"{error} shapes ({count})" for error, count in error_counts
        )
        raise ValueError(
            f"{layer_label} needs {POLYGON} geometry but has {error_summary}."
        )
    return to_wgs84(shapes, crs_lookup).selectExpr(
        "* EXCEPT (kind, wkid, parts)", compute_once(rings=orient_rings("parts"))
    )


def describe_layers(shapes: DataFrame, layer_col: str) -> DataFrame:
    """Summarise each layer's geometry types, coordinate systems and area-of-interest eligibility."""
    kind_by_col = {"points": POINT, "polylines": POLYLINE, "polygons": POLYGON}
    shape_counts = shapes.groupBy(layer_col, "kind", "wkid").count()
    summary = shape_counts.groupBy(layer_col).agg(
        *(
            F.expr(f"sum(if(kind = '{kind}', count, 0)) AS {name}")
            for name, kind in kind_by_col.items()
        ),
        F.expr("sum(if(kind IS NULL, count, 0)) AS unreadable"),
        F.expr("sum(if(kind IS NULL, 0, count)) AS readable"),
        F.expr(f"sum(if(wkid = {WGS84_WKID}, count, 0)) AS in_wgs84"),
        F.expr("count(DISTINCT wkid) AS wkid_count"),
    )
    single_kind_cases = " ".join(
        f"WHEN {name} THEN '{kind}'" for name, kind in kind_by_col.items()
    )
    return summary.selectExpr(
        quoted(layer_col),
        *kind_by_col,
        "unreadable",
        f"CASE readable WHEN 0 THEN 'None' {single_kind_cases} ELSE 'Mixed' END AS layer_kind",
        "wkid_count",
        "readable > 0 AND in_wgs84 = readable AS all_wgs84",
        "readable > 0 AND polygons = readable AND unreadable = 0 AS aoi_allowed",
    )
