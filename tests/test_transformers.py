from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from catchment.operators.enrich import Variable
from catchment.plans.transformers import (
    AddDemographics,
    AddNearest,
    LeastSquares,
    LoadOrigins,
)
from tests.support import POINT_SCHEMA, POLYGON_SCHEMA, box, collect_sorted, table

STORE_SCHEMA = "dest_id string, lon double, lat double"


def make_squares(spark, area_ids):
    return table(spark, POLYGON_SCHEMA, [(n, [box(n, 0, n + 1, 1)]) for n in area_ids])


@pytest.fixture(scope="module")
def pipeline(spark):
    """Build a pipeline over homes along a one-way street, where home n has n residents."""
    homes = [(n + 0.5, 0.5, n, 2.0 * n) for n in range(9)]
    points = table(spark, "lon double, lat double, people bigint, age double", homes)
    nodes = points.selectExpr("people AS node_id", "lon", "lat")
    edges = points.selectExpr(
        "people AS src", "people + 1 AS dst", "10L time_s", "1L length_m"
    )
    stores = table(spark, STORE_SCHEMA, [("00", 0.5, 0.5), ("08", 8.5, 0.5)])
    stages = [
        LoadOrigins("area", keepCols=("label",)),
        AddDemographics(points, (Variable("people"), Variable("age", "people"))),
        AddNearest(stores, count=1, roads=(nodes, edges)),
        SQLTransformer(statement="SELECT *, people * people AS pairs FROM __THIS__"),
        LeastSquares(("pairs",), regParam=0.0),
    ]
    return Pipeline(stages=stages)


def test_reloaded_pipeline_gives_same_predictions_for_raw_polygons(
    spark, pipeline, tmp_path
):
    model = pipeline.fit(
        make_squares(spark, [4, 5, 6]).selectExpr("*", "3 * area * area - 20 AS label")
    )
    model.save(f"{tmp_path}/model")
    predictions = collect_sorted(model.transform(make_squares(spark, [1, 7])))
    assert predictions == [
        (1, 1.5, 0.5, 1, 2.0, "08", 70, 7, 1, 0),
        (7, 7.5, 0.5, 7, 14.0, "08", 10, 1, 49, pytest.approx(127)),
    ]
    (tmp_path / "model").rename(tmp_path / "moved")
    reloaded = PipelineModel.load(f"{tmp_path}/moved")
    reversed_polygons = make_squares(spark, [7]).selectExpr(
        "area AS code", "array(reverse(rings[0])) AS rings"
    )
    assert (
        collect_sorted(
            reloaded.transform(reversed_polygons, {reloaded.stages[0].idCol: "code"})
        )
        == predictions[1:]
    )


def test_reloaded_estimator_predicts_null_when_fit_on_empty_data(spark, tmp_path):
    LeastSquares(("id",), "id", "guess").save(f"{tmp_path}/estimator")
    model = LeastSquares.load(f"{tmp_path}/estimator").fit(spark.range(0))
    assert model.transform(spark.range(1)).first().asDict() == {"id": 0, "guess": None}


def test_load_origins_requires_polygons_with_unique_ids(spark):
    for layer, id_field, expected_error in (
        (make_squares(spark, [1]), "code", "not among"),
        (table(spark, POINT_SCHEMA, []), "id", "has Point"),
        (make_squares(spark, [1, 1]), "area", "repeated"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            LoadOrigins(id_field).transform(layer)
