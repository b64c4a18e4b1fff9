"""Business listing jobs: industry filters, competitors, data quality reports and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from catchment.functions.codes import CODE_DIGITS, is_all_digits, code_status
from catchment.operators.businesses import (
    validate_code,
    count_competitors_by_chain,
    filter_by_code,
    find_competitors,
)
from catchment.operators.clusters import with_clusters
from catchment.operators.containment import (
    PolygonIndex,
    clip_points,
    points_in_polygons,
)
from catchment.operators.enrich import POPULATION, summarise
from catchment.plans.inputs import GROCERY_NAICS, RetailData
from catchment.sources.layers import write_features
from catchment.sources.workspace import resolve_output_folder


def _clip_and_save(
    listing: DataFrame, aoi: PolygonIndex, out_dir: str | None, suffix: str
) -> DataFrame:
    clipped = clip_points(listing, "business_id", aoi)
    folder = resolve_output_folder(listing.sparkSession, out_dir)
    saved = write_features(clipped, folder, f"businesses_{suffix}")
    return saved.select("business_id", "coname", "naics", "sic", "lon", "lat")


def businesses_by_naics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    code: str = "72259107",
    aoi_layer: str = "",
    layers_dir: str = "",
) -> DataFrame:
    """Save one NAICS category's businesses in the area of interest as ``businesses_<code>``.

    If ``layers_dir`` is set, the listing saved there is used and only data near the area is read.
    """
    data = RetailData(spark, data_dir)
    code = validate_code("NAICS", code)
    listing = filter_by_code(
        data.around_aoi("businesses", layers_dir, aoi_layer), "NAICS", code
    )
    return _clip_and_save(listing, data.aoi(aoi_layer), out_dir, code)


def businesses_by_sic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    code: str = "054101",
    aoi_layer: str = "",
    layers_dir: str = "",
) -> DataFrame:
    """Save one SIC category's businesses in the area of interest as ``businesses_<code>``.

    If ``layers_dir`` is set, the listing saved there is used and only data near the area is read.
    """
    data = RetailData(spark, data_dir)
    code = validate_code("SIC", code)
    listing = filter_by_code(
        data.around_aoi("businesses", layers_dir, aoi_layer), "SIC", code
    )
    return _clip_and_save(listing, data.aoi(aoi_layer), out_dir, code)


def competitors_in_aoi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    match: str = "any",
    aoi_layer: str = "",
    brand_layer: str = "stores",
    layers_dir: str = "",
) -> DataFrame:
    """Save the brand's competitors in the area of interest as ``businesses_competition``.

    A competitor shares a NAICS or SIC code with the brand's stores, or both if ``match`` is 'all'.
    ``brand_layer`` is a table in the data folder or a Parquet path. If ``layers_dir`` is set, the
    listing saved there is used and only data near the area of interest is read.
    """
    data = RetailData(spark, data_dir)
    brand_stores = data.layer(brand_layer, "coname", "naics", "sic")
    listing = data.around_aoi("businesses", layers_dir, aoi_layer)
    competitors = find_competitors(listing, brand_stores, match)
    return _clip_and_save(competitors, data.aoi(aoi_layer), out_dir, "competition")


def competitors_of_every_chain(
    spark: SparkSession, data_dir: str, min_outlets: int = 10
) -> DataFrame:
    """Count the competitors of every chain at once, matching on either code and on both."""
    listing = RetailData(spark, data_dir).read("businesses")
    businesses = listing.select("business_id", "coname", "naics", "sic").distinct()
    return count_competitors_by_chain(businesses, min_outlets)


def industry_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses by code validation status, to show how many cannot be found by code."""
    listing = RetailData(spark, data_dir).read("businesses")
    stack_args = ", ".join(
        f"'{name}', {name.lower()}, {digits}" for name, digits in CODE_DIGITS.items()
    )
    return (
        listing.select("business_id", "naics", "sic")
        .distinct()
        .selectExpr(
            f"stack({len(CODE_DIGITS)}, {stack_args}) AS (code_type, code, digits)"
        )
        .groupBy("code_type", "code", "digits")
        .count()
        .groupBy("code_type", expr(f"{code_status('code', 'digits')} AS status"))
        .agg(expr("sum(count) AS business_count"), expr("count(code) AS code_count"))
    )


def businesses_in_geographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each business to the standard geographies that cover it, at every level."""
    data = RetailData(spark, data_dir)
    geographies = data.read("geographies").select("geo_id", "geo_level", "rings")
    businesses = data.spread("businesses", data.businesses())
    return points_in_polygons(businesses, geographies, "closed").drop("lon", "lat")


def category_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses of every industry per 10,000 residents in each county."""
    data = RetailData(spark, data_dir)
    county_index = data.area_index("County", "county_id")
    valid_businesses = data.businesses("naics").where(
        f"length(naics) = {CODE_DIGITS['NAICS']} AND {is_all_digits('naics')}"
    )
    industry_counts = (
        county_index.join(valid_businesses, "half_open")
        .groupBy("county_id", "naics")
        .agg(expr("count(*) AS business_count"))
    )
    residents = county_index.join(data.residents(), "half_open")
    return summarise(
        residents, ["county_id"], [POPULATION], groups=industry_counts
    ).selectExpr(
        "*", "try_divide(10000 * business_count, population) AS per_10k_residents"
    )


def retail_clusters(
    spark: SparkSession, data_dir: str, link_m: int = 50, min_businesses: int = 10
) -> DataFrame:
    """Find shopping districts as single-linkage clusters of businesses, and count their grocers."""
    return (
        with_clusters(RetailData(spark, data_dir).businesses("naics"), link_m)
        .groupBy("cluster")
        .agg(
            expr("min(business_id) AS cluster_id"),
            expr("count(*) AS business_count"),
            expr("count(DISTINCT naics) AS category_count"),
            expr(f"count_if(naics = '{GROCERY_NAICS}') AS grocer_count"),
        )
        .where(f"business_count >= {min_businesses}")
        .drop("cluster")
    )
