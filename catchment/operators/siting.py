"""Site scoring and selection for new stores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from catchment.functions.sphere import DISTANCE_UPPER_BOUND_M
from catchment.kernels.cover import select_covering_sites
from catchment.operators.joins import semi_join, lookup_join
from catchment.operators.nearest import with_nearest
from catchment.operators.radius import (
    pairs_within,
    aggregate_covering_circles,
    aggregate_within_radius,
)
from catchment.operators.ranking import explode_nearest, require_positive_count, top_k
from catchment.session import run_concurrently
from catchment.sources.workspace import checkpoint, checkpoint_observing, write_scratch

SHORTLIST_SIZE = 256
_GAP_DECIMALS = 6
_LOCATION_KEY = ["region", "lon", "lat"]


def count_captured_residents(
    sites: DataFrame, residents: DataFrame, stores: DataFrame, competitors: DataFrame
) -> DataFrame:
    """Count the residents strictly closer to each ``site_id`` than to any store or competitor.

    Each resident location contributes to the circle that extends to its nearest shop. Totals are
    added to whole cells at a time, so a region without shops costs no more than any other. Sites
    with identical coordinates are evaluated once.
    """
    locations = residents.groupBy("lon", "lat").agg(
        expr("count(*) AS points"), expr("sum(population) AS population")
    )
    for shops, distance_col in ((stores, "own_m"), (competitors, "rival_m")):
        locations = with_nearest(
            locations, shops.selectExpr("lon", "lat", "0 AS shop"), "shop", 1
        )
        locations = locations.selectExpr(
            "* EXCEPT (nearest)", f"get(nearest, 0).distance_m AS {distance_col}"
        )
    radius = f"least(own_m, rival_m, {DISTANCE_UPPER_BOUND_M}) - 1 AS radius_m"
    is_own_store_nearest = "own_m = least(own_m, rival_m)"
    totals = {
        "point_count": "points",
        "from_own_stores": f"if({is_own_store_nearest}, population, 0)",
        "from_competitors": f"if({is_own_store_nearest}, 0, population)",
    }
    captured = aggregate_covering_circles(
        sites, locations.selectExpr("*", radius), totals
    )
    return (
        lookup_join(sites, captured, ["lon", "lat"])
        .select("site_id", *totals)
        .fillna(0, [*totals])
    )


def find_most_similar(
    places: DataFrame,
    examples: DataFrame,
    example_id_col: str,
    feature_cols: Sequence[str],
    k: int,
) -> DataFrame:
    """Return each place's k most similar examples, with ``dest_rank``, the id and a ``gap``.

    ``gap`` is the Euclidean distance, to six decimals, after dividing each feature by its standard
    deviation among the examples. Constant features and rows with a null feature are excluded.
    """
    places, examples = places.dropna(subset=feature_cols), examples.dropna(
        subset=feature_cols
    )
    # Means of equal values can differ by floating-point error, which must not count as variance.
    stddev_exprs = (
        f"if(max({name}) - min({name}) > 1e-12 * max(abs({name})), stddev_pop({name}), NULL)"
        for name in feature_cols
    )
    scaled_features = [
        f"{name} / {stddev!r}D * 1e{_GAP_DECIMALS}"
        for name, stddev in zip(
            feature_cols, examples.selectExpr(*stddev_exprs).first()
        )
        if stddev
    ]
    nearest = with_nearest(
        places, examples, example_id_col, k, features=scaled_features or ["0D"]
    )
    return explode_nearest(nearest).selectExpr(
        "* EXCEPT (distance_m)", f"distance_m / 1e{_GAP_DECIMALS} AS gap"
    )


def greedy_cover(
    sites: DataFrame,
    demand: DataFrame,
    radius_m: int,
    max_sites: int,
    shortlist: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Greedily select sites in each ``region`` by the largest marginal ``gain`` in covered demand.

    Each integer ``site`` covers the ``weight`` of the region's demand within ``radius_m``. Demand
    has one row per region and location. Ties go to the lowest site id; selection stops early when
    no site adds coverage.

    A region is never collected into a single task. Each iteration shortlists each region's best
    sites and aggregates its demand by the set of shortlisted sites covering it, which bounds the
    table size. Marginal gains never increase, so selections from the shortlist are exact as long as
    they outrank the best excluded site. Once they no longer do, the next iteration builds a new
    shortlist. Every iteration selects at least one site.
    """
    require_positive_count(max_sites)
    region_type = sites.schema["region"].dataType.simpleString()
    schema = f"region {region_type}, pick_no int, site bigint, gain bigint, cut_short boolean"
    # Deduplicate sites by location, since only the lowest id can ever be selected.
    sites = sites.groupBy(*_LOCATION_KEY).agg(
        expr("min(site) AS site"), expr("0 AS made")
    )
    demand = demand.where("weight > 0").select(*_LOCATION_KEY, "weight")
    selections = None

    def select_sites(coverage: pa.Table) -> pa.Table:
        return select_covering_sites(coverage, max_sites)

    while True:
        (sites, _), (demand, _) = run_concurrently(
            sites.sparkSession,
            [partial(write_scratch, sites), partial(write_scratch, demand)],
        )
        coverage = _aggregate_shortlist_coverage(sites, demand, radius_m, shortlist)
        new_selections, metrics = checkpoint_observing(
            coverage.groupBy("region").applyInArrow(select_sites, schema),
            unfinished="count_if(cut_short)",
        )
        selections = (
            new_selections if selections is None else selections.union(new_selections)
        )
        if not metrics["unfinished"]:
            return selections.drop("cut_short")
        selected_sites = semi_join(sites, new_selections, ["region", "site"])
        covered_demand = pairs_within(selected_sites, demand, radius_m, on=["region"])
        progress = (
            new_selections.where("cut_short")
            .groupBy("region")
            .agg(expr("max(pick_no) AS made"))
        )
        sites = lookup_join(sites.drop("made"), progress, ["region"], "inner")
        demand = semi_join(demand, progress, ["region"]).join(
            covered_demand, _LOCATION_KEY, "left_anti"
        )


def _aggregate_shortlist_coverage(
    sites: DataFrame, demand: DataFrame, radius_m: int, shortlist: int
) -> DataFrame:
    """Sum weights by covering ``sites``, and add a ``left_off`` row with the next best site's gain."""
    gains = aggregate_within_radius(
        sites, demand, {"gain": "weight"}, [radius_m], on=["region"]
    )
    ranked = top_k(
        gains.where("gain > 0"), ["region"], ["gain DESC", "site"], shortlist + 1
    )
    ranked = checkpoint(ranked.drop("radius_m"))
    coverage = (
        pairs_within(
            ranked.where(f"_rank <= {shortlist}"), demand, radius_m, on=["region"]
        )
        .groupBy(*_LOCATION_KEY, "made", "weight")
        .agg(expr("sort_array(collect_list(site)) AS sites"))
        .groupBy("region", "made", "sites")
        .agg(expr("sum(weight) AS weight"), expr("false AS left_off"))
    )
    next_best = ranked.where(f"_rank > {shortlist}")
    return coverage.union(
        next_best.selectExpr("region", "made", "array(site)", "gain", "true")
    )
