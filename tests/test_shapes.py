from __future__ import annotations

import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from catchment.operators.shapes import parse_shapes, to_wgs84, with_shape_status
from catchment.plans.geographies import aoi_mask
from catchment.sources.tables import SCHEMAS
from tests import brute
from tests.support import box, add_row_ids, collect_sorted, table

WGS84 = (6378137.0, 298.257223563)
CLARKE_1866 = (6378206.4, 294.978698214)
DATUM_SHIFTS = [(-8.0, 160.0, 176.0), (900.0, 900.0, 900.0)]
COORDINATE_SYSTEMS = [
    (4326, "geographic", *WGS84, *[None] * 8, []),
    (1, "transverse_mercator", *CLARKE_1866, -75, 0, None, None, 0.9996, 0, 0, 1, []),
    (2, "albers", *CLARKE_1866, -96, 23, 29.5, 45.5, None, 0, 0, 1, []),
    (3, "lambert_conic", *CLARKE_1866, -96, 23, 33, 45, None, 0, 0, 1, []),
    (4, "web_mercator", *WGS84, 0, 0, None, None, None, 0, 0, 1, []),
    (5, "geographic", *CLARKE_1866, *[None] * 8, DATUM_SHIFTS),
    (
        6,
        "transverse_mercator",
        *CLARKE_1866,
        177,
        -40,
        None,
        None,
        0.9996,
        5e5,
        1e7,
        1,
        DATUM_SHIFTS,
    ),
    (7, "albers", *WGS84, 170, -40, -30, -50, None, 1e5, 2e5, 0.3048, []),
    (
        8,
        "lambert_conic",
        *WGS84,
        170,
        -40,
        -30,
        -50,
        None,
        1e5,
        2e5,
        0.3048,
        DATUM_SHIFTS,
    ),
]


@pytest.fixture(scope="module")
def systems(spark):
    return table(spark, SCHEMAS["coordinate_systems"], COORDINATE_SYSTEMS)


def shape(wkid=4326, **geometry) -> str:
    return json.dumps({"spatialReference": {"wkid": wkid}, **geometry})


def parse_shape_texts(spark, texts):
    return parse_shapes(table(spark, "id bigint, shape_json string", enumerate(texts)))


def test_shapes_get_first_matching_status(spark, systems):
    # These malformed inputs are synthetic.
    unreadable = [
        None,
        "",
        "]",
        "null",
        "[1, 2]",
        "{'x': 1, 'y': 2}",
        '{"x": 1, "y": 2',
        '{"x": 1, "y": 2} and more',
        '{"x": 1, "y": 2}]',
        '{"x": NaN, "y": 2}',
        '[{"x": 1, "y": 2}]',
        shape(x="1", y=2),
        shape(x=True, y=2),
        shape(x=[1], y=2),
        shape(x=1),
        shape(rings=[[[0, 0], [0, None]]]),
        shape(rings=[[0, 0], [0, 1]]),
        shape(paths=[[[0], [1]]]),
    ]
    readable = {
        '{ "y" : 2e0, "note": "x",\n "x": -1.5 }': ("unknown_wkid", "Point", None),
        shape("4326", x=1, y=2): ("unknown_wkid", "Point", None),
        shape(77, rings=[]): ("unknown_wkid", "Polygon", 77),
        shape(rings=[]): ("incomplete", "Polygon", 4326),
        shape(rings=[[]]): ("incomplete", "Polygon", 4326),
        shape(rings=[[[0, 0], [0, 1], [0, 0]]]): ("incomplete", "Polygon", 4326),
        shape(rings=[[[0, 0], [0, 1], [1, 1], [1, 0]]]): (
            "incomplete",
            "Polygon",
            4326,
        ),
        shape(paths=[[[0, 0], [0, 1]], [[0, 0]]]): ("incomplete", "Polyline", 4326),
        shape(rings=[[[0, 0], [0, 1], [1, 1], [0.0, 0]]]): ("ok", "Polygon", 4326),
        shape(paths=[[[0, 0], [0, 1e-7]]], hasZ=False): ("ok", "Polyline", 4326),
    }
    validated = with_shape_status(
        parse_shape_texts(spark, [*unreadable, *readable]), systems
    )
    expected = [("unreadable", None, None)] * len(unreadable) + list(readable.values())
    assert collect_sorted(
        validated.select("id", "status", "kind", "wkid")
    ) == add_row_ids(expected)


def test_projections_match_published_examples_and_forward_formulas(spark, systems):
    # The first three cases are worked examples from Snyder's manual, given to 0.1 m precision.
    cases = [
        (1, 127106.5, 4484124.4, pytest.approx((-73.5, 40.5), abs=1e-6)),
        (2, 1885472.7, 1535925.0, pytest.approx((-75, 35), abs=1e-6)),
        (3, 1894410.9, 1564649.5, pytest.approx((-75, 35), abs=1e-6)),
        (4, 20037508.342789244, 0, pytest.approx((180, 0), abs=1e-9)),
        (4326, -149.53841311234567, 0.1, (-149.53841311234567, 0.1)),
        (77, 1, 2, (None, None)),
    ]
    for crs in systems.toArrow().to_pylist():
        for point in [(179.9, -45.0), (-179.2, -33.0)] if crs["wkid"] > 3 else []:
            cases.append(
                (
                    crs["wkid"],
                    *brute.project(crs, *np.array(point)),
                    pytest.approx(point, abs=1e-9),
                )
            )
    reprojected = to_wgs84(
        parse_shape_texts(spark, [shape(wkid, x=x, y=y) for wkid, x, y, _ in cases]),
        systems,
    )
    positions = collect_sorted(
        reprojected.selectExpr("id", "parts[0][0].lon", "parts[0][0].lat")
    )
    assert [row[1:] for row in positions] == [case[3] for case in cases]


def test_aoi_mask_requires_all_uploaded_shapes_to_be_valid_polygons(
    spark, systems, tmp_path
):
    reversed_polygon = shape(rings=[box(0, 0, 4, 4)[::-1], box(1, 1, 2, 2)[::-1]])
    layers = [
        ("areas", reversed_polygon),
        ("flawed", reversed_polygon),
        ("flawed", shape(77, rings=[box(5, 5, 9, 9)])),
        ("flawed", shape(rings=[box(5, 5, 9, 9)[:-1]])),
        ("mixed", reversed_polygon),
        ("mixed", shape(x=1, y=2)),
        ("mixed", None),
    ]
    uploads = add_row_ids(
        (layer, None, None, shape_json) for layer, shape_json in layers
    )
    table(spark, SCHEMAS["uploaded_features"], uploads).write.parquet(
        f"{tmp_path}/uploaded_features.parquet"
    )
    systems.write.parquet(f"{tmp_path}/coordinate_systems.parquet")
    assert collect_sorted(aoi_mask(spark, str(tmp_path), aoi_layer="areas")) == [
        (64_785, 15, 1_100)
    ]
    with pytest.raises(
        ValueError, match=r"has Point shapes \(1\) and unreadable shapes \(1\)"
    ):
        aoi_mask(spark, str(tmp_path), aoi_layer="mixed")
    with pytest.raises(
        ValueError, match=r"incomplete shapes \(1\) and unknown_wkid shapes \(1\)"
    ):
        aoi_mask(spark, str(tmp_path), aoi_layer="flawed")
