"""Jobs that relate customers' home locations to the stores they visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from catchment.functions.sphere import distance_m
from catchment.operators.changes import build_site_history
from catchment.operators.containment import points_in_polygons
from catchment.operators.enrich import HOUSEHOLDS, enrich_circles, summarise
from catchment.operators.joins import lookup_join
from catchment.operators.nearest import EligibilityRange, with_nearest
from catchment.operators.ranking import explode_nearest, exact_integer_percentile
from catchment.plans.inputs import RetailData

# A HyperLogLog sketch with 2 ** 14 buckets has a standard error below 1%.
SKETCH_BITS = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of a store's visit count.
QUANTILE_ACCURACY = 1_000


def _with_store_distance(
    data: RetailData, points: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join points to stores with valid coordinates on ``store_id`` and add ``distance_m``."""
    stores = data.stores().toDF("store_id", "store_lon", "store_lat")
    distance_expr = distance_m("lon", "lat", "store_lon", "store_lat")
    return lookup_join(points, stores, ["store_id"], how).selectExpr(
        *points.columns, f"{distance_expr} AS distance_m"
    )


def origin_store_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, distinct customers and spend by origin and store."""
    data = RetailData(spark, data_dir)
    visits = data.visits("store_id", "customer_id", "spend_cents")
    flows = (
        data.area_index()
        .join(visits, "half_open")
        .groupBy("origin_id", "store_id")
        .agg(
            expr("count(*) AS visits"),
            expr("count(DISTINCT customer_id) AS customers"),
            expr("coalesce(sum(spend_cents), 0) AS spend_cents"),
        )
    )
    flows_with_centroids = flows.join(data.origin_centres(), "origin_id")
    return _with_store_distance(data, flows_with_centroids, "left").drop("lon", "lat")


def count_visits_to_nearest_stores(
    data: RetailData, store_count: int, *store_columns: str
) -> DataFrame:
    """Return each origin's nearest stores, with ``visits`` to each and ``all_visits`` to any store."""
    flows = (
        data.area_index()
        .join(data.visits("store_id"), "half_open")
        # Filter null join keys so both joins below share one subplan, which Spark computes once.
        .where("origin_id IS NOT NULL AND store_id IS NOT NULL")
        .groupBy("origin_id", "store_id")
        .agg(expr("count(*) AS visits"))
    )
    origin_totals = flows.groupBy("origin_id").agg(expr("sum(visits) AS all_visits"))
    nearest = with_nearest(
        data.origin_centres(),
        data.stores(*store_columns),
        "store_id",
        store_count,
        carry=store_columns,
    )
    return (
        explode_nearest(nearest)
        .join(flows, ["origin_id", "store_id"], "left")
        .join(origin_totals, "origin_id", "left")
        .fillna({"visits": 0})
    )


def visits_by_store_rank(
    spark: SparkSession, data_dir: str, store_count: int = 6
) -> DataFrame:
    """Label the nearest-store features with each store's share of the origin's visits."""
    return count_visits_to_nearest_stores(
        RetailData(spark, data_dir), store_count
    ).selectExpr(
        "origin_id",
        "dest_rank",
        "store_id AS dest_id",
        "distance_m",
        "visits",
        "visits / all_visits AS visit_share",
    )


def store_trade_radius(
    spark: SparkSession, data_dir: str, percent: int = 70
) -> DataFrame:
    """Compute the radius covering ``percent``% of each store's customers, and the households in it.

    A customer's home location comes from their latest visit to that store.
    """
    data = RetailData(spark, data_dir)
    customers = (
        data.homes("store_id", "customer_id", "visited_at", "visit_id")
        .where("customer_id IS NOT NULL")
        .groupBy("store_id", "customer_id")
        .agg(expr("max(struct(visited_at, visit_id, lon, lat)) AS latest"))
        .selectExpr("store_id", "latest.lon", "latest.lat")
    )
    distances = _with_store_distance(data, customers).withColumnRenamed(
        "distance_m", "radius_m"
    )
    radii = exact_integer_percentile(distances, "store_id", "radius_m", percent)
    circles = radii.join(data.stores(), "store_id")
    return enrich_circles(circles, data.residents(), [HOUSEHOLDS]).selectExpr(
        "store_id", "count AS customers", "radius_m", "households"
    )


def market_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customers per 1,000 households for every ZIP code."""
    data = RetailData(spark, data_dir)
    zip_areas = data.areas("Zip Code", "zip_id")
    zip_index = data.area_index("Zip Code", "zip_id")
    sales = (
        zip_index.join(data.visits("customer_id", "spend_cents"), "half_open")
        .groupBy("zip_id")
        .agg(
            expr("count(DISTINCT customer_id) AS customers"),
            expr("sum(spend_cents) AS spend_cents"),
        )
    )
    all_zip_sales = zip_areas.select("zip_id").join(sales, "zip_id", "left").fillna(0)
    residents = zip_index.join(data.residents(), "half_open")
    return summarise(
        residents, ["zip_id"], [HOUSEHOLDS], groups=all_zip_sales
    ).selectExpr("*", "try_divide(1000 * customers, households) AS customers_per_1000")


def nearest_store_at_visit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the store nearest the customer's home as of each visit, to avoid data leakage."""
    data = RetailData(spark, data_dir)
    site_history = build_site_history(data.read("stores"), data.read("store_changes"))
    open_at_visit = EligibilityRange("unix_micros(visited_at)", "since", "until")
    visits = data.visits("store_id", "visited_at")
    return with_nearest(
        visits, site_history, "store_id", 1, eligible=open_at_visit
    ).selectExpr(
        "visit_id",
        "get(nearest, 0).store_id AS nearest_store_id",
        "get(nearest, 0).distance_m AS distance_m",
        "get(nearest, 0).store_id = store_id AS went_to_nearest",
    )


def approx_customers_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customers living in each standard area, using HyperLogLog sketches."""
    data = RetailData(spark, data_dir)
    customer_homes = data.homes("customer_id").where("customer_id IS NOT NULL")
    distinct_homes = data.spread("store_visits", customer_homes.distinct())
    geographies = data.read("geographies").select("geo_id", "geo_level", "rings")
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(customer_id, {SKETCH_BITS}))"
    return (
        points_in_polygons(distinct_homes, geographies, "half_open")
        .groupBy("geo_id", "geo_level")
        .agg(expr(f"{estimate_expr} AS customers"))
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 75th and 90th percentile home-to-store distance of each store's visits."""
    data = RetailData(spark, data_dir)
    quantiles_expr = (
        f"percentile_approx(distance_m, array(0.5D, 0.75D, 0.9D), {QUANTILE_ACCURACY})"
    )
    return (
        _with_store_distance(data, data.visits("store_id"))
        .groupBy("store_id")
        .agg(expr("count(*) AS visits"), expr(f"{quantiles_expr} AS at"))
        .selectExpr(
            "store_id", "visits", "at[0] AS p50_m", "at[1] AS p75_m", "at[2] AS p90_m"
        )
    )
