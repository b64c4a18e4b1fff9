"""Expansion planning: underserved origins, competitor proximity and candidate site selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, desc, expr, lit, posexplode

from catchment.operators.enrich import POPULATION, get_catalog_variables, enrich_circles
from catchment.operators.nearest import EligibilityRange, with_nearest
from catchment.operators.radius import aggregate_within_radius
from catchment.operators.ranking import explode_nearest, require_positive_count
from catchment.operators.siting import (
    count_captured_residents,
    greedy_cover,
    find_most_similar,
)
from catchment.plans.inputs import RetailData
from catchment.sources.workspace import checkpoint

PROFILE_FEATURES = ("population", "avg_income", "avg_age", "car_share")


def underserved_origins(
    spark: SparkSession, data_dir: str, min_population: int = 500, beyond_m: int = 3_000
) -> DataFrame:
    """Find populous origins far from the retailer's nearest store, and count closer competitors."""
    data = RetailData(spark, data_dir)
    populous_origins = data.enriched_centres(POPULATION).where(
        f"population >= {min_population}"
    )
    underserved = (
        with_nearest(populous_origins, data.stores(), "store_id", 1)
        .selectExpr("origin_id", "lon", "lat", "population", "inline(nearest)")
        .where(f"distance_m > {beyond_m}")
        .selectExpr("*", "distance_m - 1 AS radius_m")
    )
    return aggregate_within_radius(
        underserved, data.competitors(), {"nearer_competitors": "1L"}
    ).selectExpr(
        "origin_id",
        "population",
        "store_id AS dest_id",
        "distance_m",
        "nearer_competitors",
    )


def nearest_outlet_per_brand(
    spark: SparkSession, data_dir: str, brand_count: int = 10
) -> DataFrame:
    """Compute each origin's distance to the nearest outlet of each top competitor brand."""
    require_positive_count(brand_count)
    data = RetailData(spark, data_dir)
    branded_outlets = data.competitors("coname").where("coname IS NOT NULL")
    top_brands = (
        branded_outlets.groupBy("coname")
        .count()
        .orderBy(desc("count"), "coname")
        .take(brand_count)
    )
    brand_names = lit([row["coname"] for row in top_brands]).cast("array<string>")
    outlets = branded_outlets.withColumn(
        "brand", array_position(brand_names, col("coname")) - 1
    )
    origins = data.origin_centres().select(
        "*", posexplode(brand_names).alias("brand", "comp_brand_name")
    )
    nearest = with_nearest(
        origins,
        outlets.where("brand >= 0"),
        "business_id",
        1,
        eligible=EligibilityRange.same("brand"),
    )
    return explode_nearest(nearest).selectExpr(
        "origin_id",
        "comp_brand_name",
        "business_id AS comp_dest_id",
        "distance_m AS comp_distance_m",
    )


def approx_nearest_competitors(
    spark: SparkSession,
    data_dir: str,
    competitor_count: int = 6,
    error_share: float = 0.1,
    error_m: int = 50,
) -> DataFrame:
    """Find each block's approximate nearest competitors, sharing one search among nearby blocks.

    The distance at each rank is at most ``exact_distance * (1 + error_share) + error_m``.
    """
    data = RetailData(spark, data_dir)
    blocks = data.residents().select("unit_id", "lon", "lat")
    nearest = with_nearest(
        blocks,
        data.competitors(),
        "business_id",
        competitor_count,
        tolerance=(error_share, error_m),
    )
    return explode_nearest(nearest).selectExpr(
        "unit_id",
        "dest_rank",
        "business_id AS comp_dest_id",
        "distance_m AS comp_distance_m",
    )


def candidate_site_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residents each site would capture from competitors or cannibalise from own stores."""
    data = RetailData(spark, data_dir)
    return count_captured_residents(
        data.sites(), data.residents(), data.stores(), data.competitor_listing
    )


def analog_stores_for_sites(
    spark: SparkSession, data_dir: str, analog_count: int = 5, radius_m: int = 3_000
) -> DataFrame:
    """Find the stores whose surrounding demographics are most similar to each candidate site's."""
    data = RetailData(spark, data_dir)
    variables = get_catalog_variables(data.read("variable_catalog"), PROFILE_FEATURES)
    locations = data.sites().unionByName(data.stores(), allowMissingColumns=True)
    profiles = checkpoint(
        enrich_circles(locations, data.residents(), variables, [radius_m])
    )
    sites, stores = (
        profiles.where(f"{key} IS NOT NULL").select(key, *PROFILE_FEATURES)
        for key in ("site_id", "store_id")
    )
    return find_most_similar(
        sites, stores, "store_id", PROFILE_FEATURES, analog_count
    ).selectExpr(
        "site_id", "dest_rank AS analog_rank", "store_id", "gap AS profile_gap"
    )


def greedy_site_selection(
    spark: SparkSession, data_dir: str, picks: int = 10, reach_m: int = 2_000
) -> DataFrame:
    """Greedily select the sites that cover the most unserved residents in each media market."""
    data = RetailData(spark, data_dir)
    market_index = data.area_index("DMA", "region")
    demand_points = (
        data.residents().groupBy("lon", "lat").agg(expr("sum(population) AS weight"))
    )
    unserved = with_nearest(demand_points, data.stores(), "store_id", 1).where(
        f"coalesce(get(nearest, 0).distance_m > {reach_m}, true)"
    )
    sites = market_index.join(
        data.sites().withColumnRenamed("site_id", "site"), "half_open"
    )
    selected_sites = greedy_cover(
        sites, market_index.join(unserved, "half_open"), reach_m, picks
    )
    return selected_sites.toDF("dma_id", "pick_no", "site_id", "population_gain")
