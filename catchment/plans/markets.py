"""Market-level analysis jobs.

A market consists of all market areas with the same name. A location is counted once per market,
even where those areas overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from catchment.functions.codes import normalize_brand_name
from catchment.operators.businesses import filter_by_code
from catchment.operators.containment import PolygonIndex, points_in_polygons
from catchment.operators.enrich import GROCERY_SPEND, POPULATION, Variable, summarise
from catchment.operators.joins import lookup_join
from catchment.operators.nearest import EligibilityRange, with_nearest
from catchment.operators.ranking import explode_nearest
from catchment.plans.inputs import GROCERY_NAICS, RetailData


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population, grocery spend, own stores and competitors for each market."""
    data = RetailData(spark, data_dir)
    market_index = PolygonIndex(data.markets())
    residents = data.residents().select(
        "unit_id", "lon", "lat", "population", "grocery_spend"
    )
    outlets = (
        data.stores()
        .selectExpr("*", "true AS own")
        .union(data.competitor_listing.selectExpr("business_id", "lon", "lat", "false"))
    )
    matches = market_index.join(residents, "half_open").unionByName(
        market_index.join(outlets, "closed"), allowMissingColumns=True
    )
    variables = [
        POPULATION,
        GROCERY_SPEND,
        Variable("store_count", value="bigint(own)"),
        Variable("competitor_count", value="bigint(NOT own)"),
    ]
    market_names = data.markets().select("market_name").distinct()
    return summarise(
        matches.drop("lon", "lat").distinct(),
        ["market_name"],
        variables,
        groups=market_names,
    )


def nearest_stores_within_market(
    spark: SparkSession, data_dir: str, store_count: int = 6
) -> DataFrame:
    """Find each origin's nearest stores in the same market, treating each market independently."""
    data = RetailData(spark, data_dir)
    market_ids = (
        data.read("market_areas")
        .groupBy("market_name")
        .agg(expr("min(aoi_id) AS market"))
    )
    market_index = PolygonIndex(data.markets().join(market_ids, "market_name"))
    origins = market_index.join(data.origin_centres(), "closed").distinct()
    stores = market_index.join(data.stores(), "closed").distinct()
    nearest = with_nearest(
        origins,
        stores,
        "store_id",
        store_count,
        eligible=EligibilityRange.same("market"),
    )
    return explode_nearest(nearest).selectExpr(
        "market_name", "origin_id", "dest_rank", "store_id AS dest_id", "distance_m"
    )


def brand_share_by_market(
    spark: SparkSession, data_dir: str, naics: str = GROCERY_NAICS
) -> DataFrame:
    """Rank the brands of one industry in each market by their share of its outlets."""
    data = RetailData(spark, data_dir)
    outlets = filter_by_code(data.read("businesses"), "NAICS", naics).selectExpr(
        "business_id", "lon", "lat", f"{normalize_brand_name('coname')} AS brand"
    )
    brands = (
        points_in_polygons(outlets, data.markets(), "closed")
        .groupBy("market_name", "brand")
        .agg(expr("count(DISTINCT business_id) AS outlets"))
    )
    # Rank distinct outlet counts rather than brands: their cardinality per market stays low.
    ranks = (
        brands.groupBy("market_name", "outlets")
        .agg(expr("count(brand) AS named"), expr("sum(outlets) AS together"))
        .selectExpr(
            "market_name",
            "outlets",
            "outlets / sum(together) OVER (PARTITION BY market_name) AS outlet_share",
            "int(1 + sum(named) OVER (PARTITION BY market_name ORDER BY outlets DESC) - named)"
            " AS brand_rank",
        )
    )
    ranked = lookup_join(
        brands.where("brand IS NOT NULL"), ranks, ["market_name", "outlets"]
    )
    return ranked.select(
        "market_name", "brand", "outlets", "outlet_share", "brand_rank"
    )


def market_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population shared by each pair of overlapping markets."""
    data = RetailData(spark, data_dir)
    residents = data.residents().select("unit_id", "lon", "lat", "population")
    # Pre-aggregate points by their set of containing markets before exploding into market pairs.
    zones = (
        points_in_polygons(residents, data.markets(), "half_open")
        .groupBy("unit_id", "population")
        .agg(expr("sort_array(collect_set(market_name)) AS markets"))
        .groupBy("markets")
        .agg(
            expr("count(*) AS points"),
            expr("coalesce(sum(population), 0) AS population"),
        )
        .selectExpr("*", "explode(markets) AS market_name")
    )
    market_totals = zones.groupBy("market_name").agg(
        expr("sum(population) AS market_population")
    )
    return (
        zones.selectExpr(
            "*", "explode(array_remove(markets, market_name)) AS other_market"
        )
        .groupBy("market_name", "other_market")
        .agg(
            expr("sum(points) AS shared_points"),
            expr("sum(population) AS shared_population"),
        )
        .join(market_totals, "market_name")
        .selectExpr(
            "* EXCEPT (market_population)",
            "try_divide(shared_population, market_population) AS shared_share",
        )
    )
