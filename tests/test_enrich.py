from __future__ import annotations

import pytest

from catchment.operators.enrich import get_catalog_variables, enrich_like
from catchment.sources.tables import SCHEMAS
from tests.support import POLYGON_SCHEMA, box, collect_sorted, table

CATALOG = [
    ("people", "sum", None, ""),
    ("homes", "sum", None, ""),
    ("age", "weighted_mean", "people", ""),
]


def test_template_determines_variables_and_column_order(either):
    left, right = [box(0, 0, 1, 1)], [box(1, 0, 2, 1)]
    areas = table(
        either,
        POLYGON_SCHEMA,
        enumerate([left, right, right, [box(5, 5, 6, 6)], None, []]),
    )
    points = table(
        either,
        "lon double, lat double, people bigint, homes bigint, age double",
        [
            (0.5, 0.5, 0, None, 99.0),
            (1.0, 0.5, 1, 10, 10.0),
            (1.5, 0.0, 3, 20, 20.0),
            (1.5, 0.5, 50, None, None),
            (1.5, 0.5, None, None, 70.0),
            (1.5, 1.0, 9, 9, 9.0),
            (None, 0.5, 9, 9, 9.0),
        ],
    )
    template = table(either, "age double, notes string, homes bigint", [])
    catalog = table(either, SCHEMAS["variable_catalog"], CATALOG)
    enriched = enrich_like(
        areas.selectExpr("*", "1 AS other"), "area", template, points, catalog
    )
    assert enriched.columns == ["area", "age", "homes", "rings"]
    unmatched_rows = [(area_id, None, 0) for area_id in (3, 4, 5)]
    assert collect_sorted(enriched.drop("rings")) == [
        (0, None, 0),
        (1, 17.5, 30),
        (2, 17.5, 30),
        *unmatched_rows,
    ]


def test_rejects_invalid_templates_and_aggregation_rules(spark):
    catalog = table(
        spark, SCHEMAS["variable_catalog"], [*CATALOG, ("rent", "median", None, "")]
    )
    with pytest.raises(ValueError, match="None of the columns"):
        get_catalog_variables(catalog, ["notes"])
    with pytest.raises(ValueError, match="no usable rule for 'rent'"):
        get_catalog_variables(catalog, ["people", "rent"])
