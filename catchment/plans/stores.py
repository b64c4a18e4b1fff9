"""Store-level spatial analysis: catchments, distance rings, competitors and expected demand."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from catchment.operators.enrich import (
    GROCERY_SPEND,
    POINT_COUNT,
    POPULATION,
    Variable,
    enrich_circles,
    summarise,
)
from catchment.operators.joins import lookup_join
from catchment.operators.nearest import with_nearest
from catchment.operators.radius import aggregate_within_radius
from catchment.plans.inputs import RetailData
from catchment.sources.workspace import checkpoint

# Gravity model: the floor area used when a shop's size is unknown, and a lower bound on distance.
DEFAULT_FLOOR_M2 = 1_000
MIN_GRAVITY_DISTANCE_M = 100


def store_catchment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign residents to their nearest store and aggregate their demographics by store."""
    data = RetailData(spark, data_dir)
    stores = data.stores()
    assigned = with_nearest(data.demographics, stores, "store_id", 1).selectExpr(
        "*", "inline(nearest)"
    )
    mean_distance = Variable("mean_distance_m", weight="population", value="distance_m")
    variables = [POINT_COUNT, *data.variables, mean_distance]
    return summarise(
        assigned, ["store_id"], variables, groups=stores.select("store_id")
    )


def store_closure_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the demand that would move to the next-nearest stores if each store alone closed."""
    data = RetailData(spark, data_dir)
    residents = data.residents().select("lon", "lat", "population", "grocery_spend")
    transfers = (
        with_nearest(residents, data.stores(), "store_id", 2)
        .where("size(nearest) = 2")
        .selectExpr(
            "*",
            "get(nearest, 0).store_id AS store_id",
            "get(nearest, 1).store_id AS next_store_id",
        )
    )
    extra_distance_expr = "get(nearest, 1).distance_m - get(nearest, 0).distance_m"
    extra_distance = Variable(
        "extra_distance_m", weight="population", value=extra_distance_expr
    )
    variables = [POINT_COUNT, POPULATION, GROCERY_SPEND, extra_distance]
    return summarise(transfers, ["store_id", "next_store_id"], variables)


def store_ring_demographics(
    spark: SparkSession, data_dir: str, radii_m: Sequence[int] = (1_000, 3_000, 5_000)
) -> DataFrame:
    """Aggregate demographics within each of the given radii of every store."""
    data = RetailData(spark, data_dir)
    variables = [POINT_COUNT, *data.variables]
    return enrich_circles(data.stores(), data.demographics, variables, radii_m).drop(
        "lon", "lat"
    )


def competitors_around_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the competitors and brands near each store, and find its nearest competitor."""
    data = RetailData(spark, data_dir)
    stores = data.stores()
    competitors = checkpoint(data.competitors("coname"))
    # Most brands have a single outlet and can be summed; only chains need a distinct count.
    outlets = lookup_join(
        competitors, competitors.groupBy("coname").count(), ["coname"]
    ).selectExpr(
        "lon",
        "lat",
        "bigint(count = 1) AS independent",
        "if(count > 1, coname, NULL) AS chain",
    )
    measures = {"outlets": "1L", "independents": "independent"}
    counts = (
        aggregate_within_radius(
            stores, outlets, measures, [1_000, 5_000], distinct={"chains": "chain"}
        )
        .groupBy("store_id")
        .agg(
            expr("min_by(outlets, radius_m) AS within_1km"),
            expr("max_by(outlets, radius_m) AS within_5km"),
            expr("max_by(independents + chains, radius_m) AS brands_5km"),
        )
    )
    nearest = with_nearest(stores, competitors, "business_id", 1).selectExpr(
        "store_id",
        "get(nearest, 0).business_id AS comp_dest_id",
        "get(nearest, 0).distance_m AS comp_distance_m",
    )
    return counts.join(nearest, "store_id")


def gravity_store_demand(
    spark: SparkSession, data_dir: str, choices: int = 6
) -> DataFrame:
    """Allocate each origin's grocery spend with a gravity model and sum it by store.

    The ``choices`` nearest stores and as many competitors are weighted by floor area divided by
    squared distance.
    """
    data = RetailData(spark, data_dir)
    origins = data.enriched_centres(GROCERY_SPEND)
    add_nearest_shops = partial(with_nearest, k=choices, carry=["floor_m2"])
    with_competitors = add_nearest_shops(
        origins, data.competitors("floor_m2"), "business_id"
    )
    with_competitors = with_competitors.withColumnRenamed("nearest", "rivals")
    choice_sets = add_nearest_shops(
        with_competitors, data.stores("floor_m2"), "store_id"
    )

    attraction = (
        f"if(shop.floor_m2 > 0, shop.floor_m2, {DEFAULT_FLOOR_M2})"
        f" / pow(greatest(shop.distance_m, {MIN_GRAVITY_DISTANCE_M}), 2)"
    )
    total_attraction = " + ".join(
        f"aggregate({shops_col}, 0D, (total, shop) -> total + {attraction})"
        for shops_col in ("nearest", "rivals")
    )
    origin_store_pairs = choice_sets.selectExpr(
        "*", f"{total_attraction} AS all_pull"
    ).selectExpr("grocery_spend", "all_pull", "explode(nearest) AS shop")
    variables = [
        Variable("origin_count", value="1L"),
        Variable("expected_spend", value=f"grocery_spend * ({attraction}) / all_pull"),
    ]
    return summarise(
        origin_store_pairs.selectExpr("*", "shop.store_id"),
        ["store_id"],
        variables,
        data.stores().select("store_id"),
    )
