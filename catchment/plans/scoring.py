"""Score unseen origins and candidate store sites with the customer model."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from catchment.functions.polygons import has_rings
from catchment.functions.sphere import DISTANCE_UPPER_BOUND_M
from catchment.functions.sql import quote_all, compute_once, quoted
from catchment.operators.containment import PolygonIndex, select_by_centre
from catchment.operators.features import POLYGON, require_kind
from catchment.operators.joins import lookup_join
from catchment.operators.radius import pairs_within
from catchment.plans.inputs import RetailData
from catchment.plans.models import (
    CHOICE_SET_SIZE,
    count_customers,
    build_customer_regression,
    labelled_origins,
)
from catchment.plans.transformers import (
    AddDemographics,
    AddNearest,
    LeastSquares,
    LoadOrigins,
)
from catchment.session import at_most_once, run_concurrently
from catchment.sources.sinks import write_table
from catchment.sources.workspace import TableCache, checkpoint, resolve_output_folder

_MODEL_INPUTS = (
    "geographies",
    "block_points",
    "variable_catalog",
    "stores",
    "businesses",
    "store_visits",
)


def _build_customer_estimator(data: RetailData) -> LeastSquares:
    return LeastSquares(
        tuple(build_customer_regression(data.variables).terms), "customers", "predicted"
    )


def customer_pipeline(data: RetailData, by_road: bool = False) -> Pipeline:
    """Build the feature and customer model pipeline, to fit on polygons with ``customers``."""
    roads = (data.read("road_nodes"), data.read("road_edges")) if by_road else None
    stores = data.stores().withColumnRenamed("store_id", "dest_id")
    competitors = data.competitors().withColumnRenamed("business_id", "dest_id")
    stages = [
        LoadOrigins(keepCols=("customers",)),
        AddDemographics(data.demographics, tuple(data.variables)),
        AddNearest(stores, CHOICE_SET_SIZE, roads=roads),
        AddNearest(competitors, CHOICE_SET_SIZE, "comp_", roads),
        _build_customer_estimator(data),
    ]
    return Pipeline(stages=stages)


def _with_customer_counts(origins: DataFrame, counts: DataFrame) -> DataFrame:
    return origins.join(counts, "origin_id", "left").fillna({"customers": 0})


def score_new_origins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str = "",
    origin_layer: str = "",
    origin_id_field: str = "origin_id",
    by_road: bool = False,
) -> DataFrame:
    """Compute features and predictions for unseen origin polygons using a saved pipeline.

    The new origins are the block groups in the area of interest, or the ``origin_layer`` polygons
    if given. The pipeline is loaded from ``model_dir``. If that is not set, it is first fitted on
    the block groups outside the area of interest and saved as ``customer_pipeline``. The result,
    with both actual ``customers`` and ``predicted`` values, is saved as ``new_origin_scores``.
    """
    data = RetailData(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)

    @at_most_once
    def get_aoi_origins() -> DataFrame:
        return checkpoint(select_by_centre(data.origins(), "origin_id", data.aoi()))

    @at_most_once
    def get_customer_counts() -> DataFrame:
        return checkpoint(count_customers(data, data.area_index()))

    if not model_dir:
        tasks = [
            get_aoi_origins,
            get_customer_counts,
            partial(customer_pipeline, data, by_road),
        ]
        holdout_df, counts, pipeline = run_concurrently(spark, tasks)
        train_df = (
            data.origins().where(has_rings()).join(holdout_df, "origin_id", "left_anti")
        )
        model_dir = f"{folder}/customer_pipeline"
        pipeline.fit(_with_customer_counts(train_df, counts)).write().overwrite().save(
            model_dir
        )

    if origin_layer:
        layer = data.layer(origin_layer, origin_id_field)
        require_kind(layer, POLYGON, "The origin layer")
        new_origins = layer.selectExpr(
            f"{quoted(origin_id_field)} AS origin_id", "rings"
        )
        counts = count_customers(data, PolygonIndex(new_origins))
    else:
        new_origins = get_aoi_origins()
        counts = get_customer_counts()
    scored = PipelineModel.load(model_dir).transform(new_origins)
    feature_cols = quote_all(scored.drop("lon", "lat", "predicted").columns)
    result = _with_customer_counts(scored, counts).select(
        *feature_cols, "customers", "predicted"
    )
    return write_table(result, folder, "new_origin_scores")


def score_site_scenarios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sites_layer: str = "",
    site_id_field: str = "site_id",
) -> DataFrame:
    """Predict the change in customers per origin from opening each candidate site independently.

    The sites are retail space available to lease, or the ``sites_layer`` points if given. Baseline
    features and the model are saved once and reused across scenarios and runs. A site only affects
    origins where it is closer than the last-ranked store in the choice set, so one join finds the
    affected origins for all scenarios. Each site's total score change is saved as ``site_gains``.
    """
    data = RetailData(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    if sites_layer:
        layer = data.layer(sites_layer, site_id_field, "lon", "lat")
        sites = layer.selectExpr(
            f"{quoted(site_id_field)} AS site_id", "lon", "lat"
        ).distinct()
    else:
        sites = data.sites()
    cache = TableCache(spark, folder, data.versions(*_MODEL_INPUTS))
    origins = cache.keep("original_features", partial(labelled_origins, data, folder))

    def fit_model() -> DataFrame:
        statement = _build_customer_estimator(data).fit(origins).getStatement()
        return spark.range(0, 1, 1, 1).select(lit(statement).alias("statement"))

    model = SQLTransformer(
        statement=cache.keep("original_model", fit_model).first()["statement"]
    )
    distance_cols = [f"distance_m_{rank}" for rank in range(1, CHOICE_SET_SIZE + 1)]
    store_distances = f"array_compact(array({', '.join(distance_cols)}))"
    search_areas = model.transform(origins).selectExpr(
        "* EXCEPT (predicted)",
        compute_once(score_before="predicted"),
        f"coalesce({distance_cols[-1]} - 1, {DISTANCE_UPPER_BOUND_M}) AS radius_m",
    )
    affected = pairs_within(search_areas, sites).selectExpr(
        "*",
        compute_once(
            dest_rank=f"1 + size(filter({store_distances}, store -> store <= distance_m))",
            with_site=f"sort_array(array_append({store_distances}, distance_m))",
        ),
    )
    revised = affected.withColumns(
        {name: get("with_site", i) for i, name in enumerate(distance_cols)}
    )
    scores = model.transform(revised).selectExpr(
        "site_id",
        "origin_id",
        "dest_rank",
        "distance_m",
        "customers",
        "score_before",
        "predicted AS score_after",
    )
    scores = write_table(scores, folder, "site_scenarios")
    gains = scores.groupBy("site_id").agg(
        expr("count(*) AS origins"),
        expr("sum(score_after - score_before) AS score_change"),
    )
    all_site_gains = lookup_join(sites.select("site_id"), gains, ["site_id"])
    write_table(
        all_site_gains.fillna(0, ["origins", "score_change"]), folder, "site_gains"
    )
    return scores
