"""Apply open, move and close events to stores and businesses, and refresh the affected features.

The latest valid change per store wins, ordered by ``changed_at`` and then ``change_id``. Results
are unaffected by duplicate or out-of-order events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.sphere import DISTANCE_UPPER_BOUND_M, located
from catchment.functions.sql import quote_all
from catchment.operators.joins import semi_join
from catchment.operators.radius import SmallPointIndex
from catchment.operators.sheets import SheetedTable

# SQL expression for the reason a change is invalid; null for valid changes.
INVALID_CHANGE_REASON = f"""CASE
    WHEN change_kind = 'close' THEN NULL
    WHEN (change_kind IN ('open', 'move')) IS NOT TRUE THEN 'unknown kind'
    WHEN {located()} IS NOT TRUE THEN 'not located' END"""

_LISTING_COLUMNS = ("coname", "naics", "sic", "lon", "lat")
_MICROS_PER_DAY = 86_400_000_000
_UNBOUNDED_MICROS = 2**62


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that fail validation, with a ``reason`` column."""
    return changes.selectExpr("*", f"{INVALID_CHANGE_REASON} AS reason").where(
        "reason IS NOT NULL"
    )


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the store state that results from each valid change."""
    return changes.where(f"{INVALID_CHANGE_REASON} IS NULL").selectExpr(
        "store_id",
        "changed_at",
        "change_id AS last_change_id",
        "change_kind != 'close' AS is_open",
        "if(change_kind = 'close', NULL, lon) AS lon",
        "if(change_kind = 'close', NULL, lat) AS lat",
    )


def get_latest_states(states: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return the latest state for each store, plus any aggregates in ``extra_aggs``."""
    return (
        states.groupBy("store_id")
        .agg(
            F.expr(
                "max(struct(changed_at, last_change_id, is_open, lon, lat)) AS latest"
            ),
            *(F.expr(f"{expr} AS {name}") for name, expr in extra_aggs.items()),
        )
        .selectExpr("store_id", "latest.*", *extra_aggs)
    )


def build_initial_states(stores: DataFrame) -> DataFrame:
    """Build the initial store state table. Later closures are soft deletes via ``is_open``."""
    return stores.selectExpr(
        "*",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS last_change_id",
        "true AS is_open",
    )


def get_changed_states(states: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``states``, preserving columns the changes do not set."""
    latest = get_latest_states(get_valid_changes(changes))
    attribute_cols = quote_all(
        name for name in states.columns if name not in latest.columns
    )
    current = states.selectExpr(
        "store_id", "struct(changed_at, last_change_id) AS _as_of", *attribute_cols
    )
    return (
        latest.join(current, "store_id", "left")
        .where(
            "_as_of.changed_at IS NULL OR struct(changed_at, last_change_id) > _as_of"
        )
        .selectExpr(*quote_all(states.columns))
    )


def apply_store_changes(stores: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes and return ``store_id``, ``lon`` and ``lat`` for the open stores."""
    states = build_initial_states(stores.select("store_id", "lon", "lat"))
    latest = get_latest_states(states.unionByName(get_valid_changes(changes)))
    return latest.where("is_open").select("store_id", "lon", "lat")


def build_site_history(stores: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each store's site history, with inclusive ``since`` and ``until`` in microseconds.

    A site is valid until the next change that day, or the first change on a later day.
    Partitioning the window by day limits skew from stores with very many changes.
    """
    states = build_initial_states(stores.select("store_id", "lon", "lat"))
    sites = (
        states.unionByName(get_valid_changes(changes))
        .groupBy(
            "store_id",
            F.expr(f"coalesce(unix_micros(changed_at), -{_UNBOUNDED_MICROS}) AS since"),
        )
        .agg(F.expr("max_by(struct(lon, lat), coalesce(last_change_id, 0)) AS site"))
        .selectExpr(
            "store_id", "since", "site.*", f"since DIV {_MICROS_PER_DAY} AS day"
        )
    )
    next_day_expr = f"lead(first, 1, {_UNBOUNDED_MICROS}) OVER (PARTITION BY store_id ORDER BY day) AS next_day"
    first_per_day = sites.groupBy("store_id", "day").agg(F.expr("min(since) AS first"))
    return (
        sites.selectExpr(
            "*", "lead(since) OVER (PARTITION BY store_id, day ORDER BY since) AS next"
        )
        .join(
            first_per_day.selectExpr("store_id", "day", next_day_expr),
            ["store_id", "day"],
        )
        .where(located())
        .selectExpr(
            "store_id", "lon", "lat", "since", "coalesce(next, next_day) - 1 AS until"
        )
    )


def apply_listing_changes(businesses: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes and return the id, name, industry codes and location of open businesses.

    The latest valid change per business overwrites all of these fields, even with nulls.
    """
    state_expr = (
        f"struct(changed_at, change_id, change_kind, {', '.join(_LISTING_COLUMNS)})"
    )
    valid_changes = changes.where(f"{INVALID_CHANGE_REASON} IS NULL")
    latest = valid_changes.groupBy("business_id").agg(
        F.expr(f"max({state_expr}) AS latest")
    )
    changed = latest.selectExpr("business_id", "latest.*").where(
        "change_kind != 'close'"
    )
    unchanged = businesses.join(valid_changes, "business_id", "left_anti")
    return unchanged.select("business_id", *_LISTING_COLUMNS).union(
        changed.select("business_id", *_LISTING_COLUMNS)
    )


def get_changed_sites(
    before: DataFrame, after: DataFrame, changes: DataFrame, id_col: str
) -> SmallPointIndex:
    """Return an index of the old and new locations of the destinations in ``changes``."""
    all_sites = before.select(id_col, "lon", "lat").union(
        after.select(id_col, "lon", "lat")
    )
    return SmallPointIndex(semi_join(all_sites, changes, [id_col]))


def impact_radius_expr(k: int) -> str:
    """Return SQL for the radius within which a change can affect an origin's k ``nearest``.

    Adds a one-metre tolerance for distances rounded by a different formula.
    """
    return f"coalesce(get(nearest, {k - 1}).distance_m + 1, {DISTANCE_UPPER_BOUND_M})"


def revise_nearest(
    saved: DataFrame,
    changed_sites: SmallPointIndex,
    search_fn: Callable[[DataFrame], DataFrame],
    k: int,
) -> DataFrame:
    """Incrementally update saved k ``nearest`` lists and add a ``changed`` flag.

    A list can change only if it has fewer than k entries or one of ``changed_sites`` is no farther
    than its last entry. Only those rows are passed to ``search_fn``, which must add ``nearest``
    using the current destinations. All other rows pass through unchanged.
    """
    columns = quote_all(name for name in saved.columns if name != "nearest")
    affected, unaffected = changed_sites.split(
        saved.selectExpr("*", f"{impact_radius_expr(k)} AS radius_m")
    )
    recomputed = search_fn(affected.selectExpr(*columns, "nearest AS _saved"))
    return recomputed.selectExpr(
        *columns, "nearest", "nearest != _saved AS changed"
    ).union(unaffected.selectExpr(*columns, "nearest", "false"))


def with_impact_radius(nearest_lists: DataFrame, k: int) -> DataFrame:
    """Add the impact radius as ``reach_m`` so the lists can be saved as a ``SheetedTable``."""
    return nearest_lists.withColumn("reach_m", F.expr(impact_radius_expr(k)))


def update_saved_nearest(
    saved: SheetedTable,
    changed_sites: SmallPointIndex,
    search_fn: Callable[[DataFrame], DataFrame],
    k: int,
    folder: str,
) -> SheetedTable:
    """Apply ``revise_nearest``, reading and writing only spatial partitions near a changed site."""

    def update_rows(df: DataFrame) -> DataFrame:
        return with_impact_radius(revise_nearest(df, changed_sites, search_fn, k), k)

    return saved.revise({"reach_m": changed_sites}, update_rows, folder)
