"""Models over the engineered features: customers, store choice, site forecasts and segments."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.functions.sphere import DISTANCE_UPPER_BOUND_M
from catchment.functions.sql import quoted
from catchment.operators.containment import PolygonIndex, points_in_polygons
from catchment.operators.enrich import Variable, get_catalog_variables, enrich
from catchment.operators.gravity import (
    USUAL_DISTANCE_POWER,
    USUAL_SIZE_POWER,
    choice_probabilities_expr,
    fit_exponents,
    summarise_groups,
)
from catchment.operators.learning import (
    NUM_FOLDS,
    FeatureModel,
    RegressionSpec,
    fit_segments,
    fold_expr,
)
from catchment.operators.nearest import with_nearest
from catchment.operators.radius import aggregate_within_radius
from catchment.operators.ranking import nearest_to_columns, columns_to_nearest
from catchment.plans.customers import count_visits_to_nearest_stores
from catchment.plans.inputs import RetailData
from catchment.plans.revisions import after_store_changes
from catchment.plans.stages import run_stages
from catchment.plans.training import TrainingInputs, training_stages
from catchment.session import run_concurrently
from catchment.sources.sinks import write_table
from catchment.sources.workspace import (
    checkpoint,
    checkpoint_observing,
    resolve_output_folder,
)

CHOICE_SET_SIZE = 6
# Assumed floor area of a new store, also used to impute missing values.
TYPICAL_FLOOR_M2 = 1_500
# Offsets added to distances to keep attraction finite at zero distance. A centroid represents
# homes spread around it, so it gets a larger offset.
HOME_OFFSET_M, CENTROID_OFFSET_M = 200, 1_000
SITE_RADII_M = (1_000, 3_000, 5_000)
SEGMENT_FEATURES = ("avg_income", "avg_age", "car_share", "child_share")


def count_customers(data: RetailData, origin_index: PolygonIndex) -> DataFrame:
    """Count the distinct ``customers`` living in each origin, omitting origins with none."""
    homes = data.homes("customer_id").where("customer_id IS NOT NULL").distinct()
    matches = origin_index.join(homes, "half_open")
    return matches.groupBy("origin_id").agg(
        F.expr("count(DISTINCT customer_id) AS customers")
    )


def labelled_origins(data: RetailData, folder: str) -> DataFrame:
    """Build the training table for origins with rings: features, centroid and ``customers``."""

    def build_features() -> DataFrame:
        inputs = TrainingInputs.read(data)
        stages = training_stages(inputs, CHOICE_SET_SIZE, CHOICE_SET_SIZE)
        return run_stages(
            inputs.origins, stages, f"{folder}/interim", side_by_side=True
        ).table

    def build_labels() -> DataFrame:
        counts = count_customers(data, data.area_index())
        return checkpoint(
            data.origin_centres()
            .join(counts, "origin_id", "left")
            .fillna({"customers": 0})
        )

    features, labels = run_concurrently(data.spark, [build_features, build_labels])
    return checkpoint(labels.join(features, "origin_id"))


def build_customer_regression(variables: list[Variable]) -> RegressionSpec:
    """Model customers as households times a rate that is linear in demographics and in the
    attraction of own and competitor stores. Least squares fits this in a single pass.
    """
    features = [variable.name for variable in variables]
    total_terms = [
        quoted(variable.name) for variable in variables if not variable.weight
    ]
    rate_terms = [
        f"ln(1 + greatest(0, {quoted(var.name)}))" for var in variables if var.weight
    ]
    offset_distances, attraction = {}, {}
    for group, prefix in (("own", ""), ("rival", "comp_")):
        distance_cols = [
            f"{prefix}distance_m_{rank}" for rank in range(1, CHOICE_SET_SIZE + 1)
        ]
        features += distance_cols
        # Impute missing ranks with the upper bound, giving less attraction than any real store.
        imputed = (
            f"coalesce({name}, {DISTANCE_UPPER_BOUND_M})" for name in distance_cols
        )
        offset_distances[group] = [
            f"{distance} + {CENTROID_OFFSET_M}" for distance in imputed
        ]
        attraction[group] = " + ".join(
            f"pow({distance}, -2)" for distance in offset_distances[group]
        )
    rate_terms += [
        f"ln({expr})" for expr in (offset_distances["own"][0], *attraction.values())
    ]
    rate_terms.append(
        f"({attraction['own']}) / ({attraction['own']} + {attraction['rival']})"
    )
    terms = [*total_terms, *(f"households * {rate}" for rate in rate_terms)]
    return RegressionSpec(
        "customers", features, terms, LinearRegression(regParam=1e-3, solver="normal")
    )


def train_customer_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and cross-validate a model of the number of customers per origin.

    The model fitted on all origins is saved as ``customer_model``, and the held-out error of each
    fold as ``customer_model_error``.
    """
    data = RetailData(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    origins = labelled_origins(data, folder)
    cv_predictions, model = build_customer_regression(data.variables).cross_fit(
        origins, "origin_id", "predicted"
    )
    cv_metrics = cv_predictions.rollup("fold").agg(
        F.expr("count(*) AS origins"),
        F.expr("avg(pow(predicted - customers, 2)) AS mean_squared_error"),
        F.expr("var_pop(customers) AS error_of_the_mean"),
    )
    run_concurrently(
        spark,
        [
            lambda: model.save(spark, f"{folder}/customer_model"),
            lambda: write_table(cv_metrics, folder, "customer_model_error"),
        ],
    )
    return cv_predictions.select("origin_id", "customers", "fold", "predicted")


def score_revised_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict customers before and after store changes, using a model fitted on baseline features.

    The model is saved as ``customer_model`` and the scores as ``customer_predictions``.
    """
    data = RetailData(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    origins = labelled_origins(data, folder)

    def fit_and_reload_model() -> FeatureModel:
        build_customer_regression(data.variables).fit(origins).save(
            spark, f"{folder}/customer_model"
        )
        return FeatureModel.load(spark, f"{folder}/customer_model")

    def update_nearest_stores() -> DataFrame:
        nearest_expr = columns_to_nearest(
            CHOICE_SET_SIZE, {"distance_m": "distance_m", "dest_id": "store_id"}
        )
        return checkpoint(
            after_store_changes(
                data, origins.selectExpr("*", nearest_expr), CHOICE_SET_SIZE
            )
        )

    model, revised = run_concurrently(
        spark, [fit_and_reload_model, update_nearest_stores]
    )
    baseline_scores = model.score(revised, "score_before").selectExpr(
        "*", "distance_m_1 AS nearest_before_m"
    )
    old_distance_cols = (f"distance_m_{rank}" for rank in range(1, CHOICE_SET_SIZE + 1))
    revised_features = baseline_scores.drop(*old_distance_cols).selectExpr(
        "*", *nearest_to_columns(CHOICE_SET_SIZE, {"distance_m": "distance_m"})
    )
    predictions = model.score(revised_features, "score_after").selectExpr(
        "origin_id",
        "customers",
        "nearest_before_m",
        "distance_m_1 AS nearest_after_m",
        "score_before",
        "score_after",
    )
    return write_table(predictions, folder, "customer_predictions")


def store_choice_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Model how each origin's visits are distributed among its nearest stores.

    Probabilities are out-of-fold predictions from a gravity model. The exponents fitted on all
    origins are saved as ``store_choice_model``.
    """
    data = RetailData(spark, data_dir)
    store_struct = "struct(dest_rank, store_id, visits, distance_m, floor_m2)"
    choices = checkpoint(
        count_visits_to_nearest_stores(data, CHOICE_SET_SIZE, "floor_m2")
        .groupBy("origin_id")
        .agg(F.expr(f"sort_array(collect_list({store_struct})) AS shops"))
        .selectExpr(
            "*",
            f"{fold_expr('origin_id')} AS fold",
            "shops.visits AS visits",
            f"transform(shops, s -> ln(if(s.floor_m2 > 0, s.floor_m2, {TYPICAL_FLOOR_M2})))"
            " AS log_size",
            f"transform(shops, s -> ln(s.distance_m + {CENTROID_OFFSET_M})) AS log_distance",
        )
    )
    # One model per held-out fold, plus one that holds out a nonexistent fold to train on all data.
    model_ids = spark.range(0, NUM_FOLDS + 1, 1, 1).selectExpr("int(id) AS left_out")
    train_df = choices.where("array_max(visits) > 0").selectExpr(
        "*", f"explode(array_remove(sequence(0, {NUM_FOLDS}), fold)) AS left_out"
    )
    exponents = fit_exponents(
        train_df, model_ids, "left_out", CHOICE_SET_SIZE, penalty=1.0
    )
    exponents = checkpoint(
        model_ids.join(exponents, "left_out", "left").fillna(
            {"size_power": USUAL_SIZE_POWER, "distance_power": USUAL_DISTANCE_POWER}
        )
    )
    final_params = exponents.where(f"left_out = {NUM_FOLDS}").selectExpr(
        "size_power",
        "distance_power",
        f"{CENTROID_OFFSET_M} AS distance_offset_m",
        f"{TYPICAL_FLOOR_M2} AS unknown_floor_m2",
    )
    write_table(
        final_params, resolve_output_folder(spark, out_dir), "store_choice_model"
    )
    return (
        choices.join(exponents, F.expr("fold = left_out"))
        .selectExpr(
            "origin_id",
            "shops",
            f"posexplode({choice_probabilities_expr()}) AS (i, probability)",
        )
        .selectExpr(
            "origin_id",
            "i + 1 AS dest_rank",
            "shops[i].store_id AS dest_id",
            "shops[i].visits AS visits",
            "probability",
        )
    )


def fit_distance_decay(
    spark: SparkSession, data_dir: str, min_visits: int = 500
) -> DataFrame:
    """Estimate the gravity model's store size and distance decay exponents for each state.

    Only visits to one of the stores nearest the customer's home are used. The exponents are null
    where they are not identifiable from the visits.
    """
    data = RetailData(spark, data_dir)
    trips = data.visits("store_id").groupBy("lon", "lat", "store_id").count()
    state_trips = points_in_polygons(
        trips, data.areas("State", "state_id"), "half_open"
    )
    valid_stores = data.stores("floor_m2").where("floor_m2 > 0")
    choices = checkpoint(
        with_nearest(
            state_trips, valid_stores, "store_id", CHOICE_SET_SIZE, carry=["floor_m2"]
        )
        .where("array_contains(nearest.store_id, store_id)")
        .selectExpr(
            "state_id",
            "transform(nearest, s -> if(s.store_id = store_id, count, 0)) AS visits",
            "transform(nearest, s -> ln(s.floor_m2)) AS log_size",
            f"transform(nearest, s -> ln(s.distance_m + {HOME_OFFSET_M})) AS log_distance",
        )
    )
    states = checkpoint(
        summarise_groups(choices, "state_id").where(f"visits >= {min_visits}")
    )
    exponents = fit_exponents(
        choices, states.where("identified"), "state_id", CHOICE_SET_SIZE
    )
    return states.join(exponents, "state_id", "left").drop("identified")


def _with_radius_features(data: RetailData, places: DataFrame) -> DataFrame:
    """Add counts of households, other own stores and competitors within each radius of a place."""
    neighbours = (
        data.residents()
        .selectExpr("lon", "lat", "households", "0L AS stores", "0L AS competitors")
        .union(data.stores().selectExpr("lon", "lat", "0L", "1L", "0L"))
        .union(data.competitors().selectExpr("lon", "lat", "0L", "0L", "1L"))
    )
    sum_exprs = {
        "households": "households",
        "stores": "stores",
        "competitors": "competitors",
    }
    totals = aggregate_within_radius(places, neighbours, sum_exprs, SITE_RADII_M)
    feature_exprs = sum_exprs | {"stores": "stores - int(place_kind = 'store')"}
    return totals.groupBy(*places.columns).agg(
        *(
            F.expr(f"max(if(radius_m = {radius}, {expr}, NULL)) AS {name}_{radius}m")
            for name, expr in feature_exprs.items()
            for radius in SITE_RADII_M
        )
    )


def forecast_site_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Model store visits from trade area features, and forecast visits at every candidate site.

    Predictions are of ln(1 + visits) and are out-of-fold for existing stores. The model fitted on
    all stores is saved as ``site_model``, and its forecasts as ``site_forecasts``.
    """
    data = RetailData(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    places = (
        data.stores("floor_m2")
        .selectExpr(
            "'store' AS place_kind", "store_id AS place_id", "lon", "lat", "floor_m2"
        )
        .union(
            data.sites().selectExpr(
                "'site'", "site_id", "lon", "lat", str(TYPICAL_FLOOR_M2)
            )
        )
    )
    visits = data.read("store_visits").groupBy(F.expr("store_id AS place_id"))
    features_df, visits = run_concurrently(
        spark,
        [
            lambda: checkpoint(_with_radius_features(data, places)),
            lambda: checkpoint(
                visits.agg(F.expr("count(DISTINCT visit_id) AS visits"))
            ),
        ],
    )
    radius_cols = [name for name in features_df.columns if name not in places.columns]
    regression = RegressionSpec(
        label="ln(1 + visits)",
        features=["floor_m2", *radius_cols],
        terms=[
            f"ln(if(floor_m2 > 0, floor_m2, {TYPICAL_FLOOR_M2}))",
            *(f"ln(1 + {c})" for c in radius_cols),
        ],
        estimator=LinearRegression(regParam=0.01, solver="normal"),
    )
    stores = features_df.where("place_kind = 'store'").join(visits, "place_id", "left")
    cv_predictions, model = regression.cross_fit(
        stores.fillna({"visits": 0}), "place_id", "predicted_log"
    )
    forecasts = model.score(features_df.where("place_kind = 'site'"), "predicted_log")
    forecasts, _ = run_concurrently(
        spark,
        [
            lambda: write_table(forecasts, folder, "site_forecasts"),
            lambda: model.save(spark, f"{folder}/site_model"),
        ],
    )
    return cv_predictions.unionByName(forecasts, allowMissingColumns=True).select(
        "place_kind", "place_id", "visits", "predicted_log"
    )


def segment_origins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 6
) -> DataFrame:
    """Cluster origins into neighbourhood segments by their demographics.

    The scaling and the segment means are saved as ``segment_model``, whose predictions are
    zero-based (``segment - 1``). Origins with a missing feature get a null segment.
    """
    data = RetailData(spark, data_dir)
    required_cols = ["avg_income", "avg_age", "car_share", "children", "population"]
    variables = get_catalog_variables(data.read("variable_catalog"), required_cols)
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in SEGMENT_FEATURES)
    profiles, metrics = checkpoint_observing(
        enrich(data.origins(), "origin_id", data.residents(), variables)
        .selectExpr("*", "try_divide(children, population) AS child_share")
        .select("origin_id", *SEGMENT_FEATURES),
        complete=f"count_if({is_complete})",
    )
    incomplete = profiles.where(f"NOT ({is_complete})").selectExpr(
        "*", "int(NULL) AS segment"
    )
    if not metrics["complete"]:
        return incomplete
    model = fit_segments(profiles.where(is_complete), SEGMENT_FEATURES, segments)
    model.save(spark, f"{resolve_output_folder(spark, out_dir)}/segment_model")
    segmented = model.score(profiles.where(is_complete), "segment")
    return segmented.withColumn("segment", F.expr("segment + 1")).unionByName(
        incomplete
    )
