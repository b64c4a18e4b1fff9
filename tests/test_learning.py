from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from catchment.operators.gravity import fit_exponents, summarise_groups
from catchment.operators.learning import FeatureModel, RegressionSpec, fold_expr
from tests.support import collect_sorted, table

CHOICE_SCHEMA = "state string, log_size array<double>, log_distance array<double>, visits array<double>"


def test_predictions_are_out_of_fold_and_saved_model_reloads(spark, tmp_path):
    df = spark.range(100).selectExpr(
        "id", f"2 * id + if({fold_expr('id')} = 0, 1000, 0) AS y"
    )
    predictions, model = RegressionSpec(
        "y", ["id"], ["id"], LinearRegression()
    ).cross_fit(df, "id", "estimate")
    outlier_fold = predictions.where("fold = 0").collect()
    assert outlier_fold and all(
        row["estimate"] == pytest.approx(2 * row["id"], abs=1e-6)
        for row in outlier_fold
    )

    model.save(spark, str(tmp_path))
    reloaded = FeatureModel.load(spark, str(tmp_path))
    assert collect_sorted(reloaded.score(df, "score")) == collect_sorted(
        model.score(df, "score")
    )
    with pytest.raises(
        ValueError, match=r"lacks these features of the model: \['id'\]"
    ):
        reloaded.score(df.drop("id"), "score")


def test_fit_recovers_atypical_exponents(spark):
    rng = np.random.default_rng(1)
    true_exponents = {"near": (0.7, 1.9), "odd": (-1.0, -0.5)}
    rows = []
    for state, (size_exponent, distance_exponent) in true_exponents.items():
        for num_stores in [1, 2, 3] * 10:
            log_size, log_distance = rng.normal(7, 1, (2, num_stores))
            attraction = np.exp(
                size_exponent * log_size - distance_exponent * log_distance
            )
            rows.append(
                (
                    state,
                    log_size.tolist(),
                    log_distance.tolist(),
                    (attraction / attraction.sum()).tolist(),
                )
            )
    choices = table(spark, CHOICE_SCHEMA, rows)
    fitted = fit_exponents(choices, choices.select("state").distinct(), "state", 3)
    assert {row[0]: row[1:] for row in collect_sorted(fitted)} == {
        s: pytest.approx(exponents, abs=1e-8) for s, exponents in true_exponents.items()
    }


def test_exponents_are_identifiable_only_without_separation_or_collinearity(spark):
    larger = ([1.0, 0.0], [0.0, 0.0])
    nearer = ([0.0, 0.0], [0.0, 1.0])
    choices_by_state = {
        "always the nearer": [(*larger, [1, 1]), (*nearer, [3, 0])],
        "mixed": [(*larger, [1, 1]), (*nearer, [3, 1])],
        "no choice": [([1.0], [1.0], [4])],
        "size goes with distance": [
            ([0.0, 1.0], [0.0, 2.0], [1, 1]),
            ([0.0, 3.0], [0.0, 6.0], [1, 2]),
        ],
        "sizes are equal": [(*nearer, [3, 1])],
    }
    choices = table(
        spark,
        CHOICE_SCHEMA,
        [(state, *row) for state, rows in choices_by_state.items() for row in rows],
    )
    assert collect_sorted(summarise_groups(choices, "state")) == [
        (state, sum(sum(row[2]) for row in rows), state == "mixed")
        for state, rows in choices_by_state.items()
    ]
