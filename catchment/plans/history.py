"""Point-in-time training data: monthly snapshots, customer features and competitor openings."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor

from catchment.functions.sphere import distance_m, located
from catchment.functions.times import MICROS_PER_HOUR, before, utc_date
from catchment.operators.businesses import find_competitors
from catchment.operators.changes import apply_listing_changes, apply_store_changes
from catchment.operators.enrich import Variable, get_catalog_variables, summarise
from catchment.operators.features import compute_centroids
from catchment.operators.joins import lookup_join
from catchment.operators.nearest import PointIndex, with_nearest
from catchment.operators.radius import pairs_within
from catchment.operators.ranking import nearest_to_columns, with_count_below
from catchment.plans.inputs import RetailData
from catchment.session import at_most_once, run_concurrently
from catchment.sources.sinks import write_table
from catchment.sources.workspace import (
    checkpoint,
    list_committed_tables,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

HOME_VARIABLES = ("avg_income", "avg_age", "car_share")
MAX_CONCURRENT_MONTHS = 3
_SALES_VARIABLES = [Variable("visits", value="1L"), Variable("spend_cents")]


def build_customer_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2025-05-01",
) -> DataFrame:
    """Build customer features as of a cutoff, labelled with subsequent visits and spend.

    Features use only visits before ``cutoff``, an ISO date or timestamp that defaults to UTC.
    Among those visits, the latest valid home coordinates give the customer's location, and the
    most visited store is their usual store. The result is written to ``customer_train``.
    """
    data = RetailData(spark, data_dir)
    customers, origin_index, variables, store_index, competitor_index = (
        run_concurrently(
            spark,
            [
                lambda: checkpoint(_build_customer_histories(data, cutoff)),
                data.area_index,
                lambda: get_catalog_variables(
                    data.read("variable_catalog"), HOME_VARIABLES
                ),
                lambda: PointIndex(data.stores(), "store_id", 1),
                lambda: PointIndex(data.competitors(), "business_id", 1),
            ],
        )
    )
    customer_origins = origin_index.join(
        customers.select("customer_id", "lon", "lat"), "half_open"
    )
    customer_origins = customer_origins.groupBy("customer_id").agg(
        F.expr("min(origin_id) AS origin_id")
    )
    residents = origin_index.join(data.demographics, "half_open")
    home_demographics = summarise(
        residents, ["origin_id"], variables, groups=customer_origins
    )

    with_nearest_store = store_index.attach(customers).withColumnRenamed(
        "nearest", "own"
    )
    usual_stores = data.stores().toDF("usual_store_id", "usual_lon", "usual_lat")
    training_data = (
        lookup_join(
            competitor_index.attach(with_nearest_store),
            usual_stores,
            ["usual_store_id"],
        )
        .join(home_demographics, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "origin_id",
            *(variable.name for variable in variables),
            "get(own, 0).store_id AS dest_id",
            "get(own, 0).distance_m AS distance_m",
            "get(nearest, 0).business_id AS comp_dest_id",
            "get(nearest, 0).distance_m AS comp_distance_m",
            "usual_store_id",
            f"{distance_m('lon', 'lat', 'usual_lon', 'usual_lat')} AS usual_distance_m",
            "visits",
            "spend_cents",
            "later_visits",
            "later_spend_cents",
        )
    )
    return write_table(
        training_data, resolve_output_folder(spark, out_dir), "customer_train"
    )


def _build_customer_histories(data: RetailData, cutoff: str) -> DataFrame:
    """Aggregate visits per customer seen before the cutoff, with their home ``lon`` and ``lat``."""
    before_cutoff = before("visited_at", cutoff)
    metric_exprs = {
        "visits": f"if({before_cutoff}, 1L, 0)",
        "spend_cents": f"if({before_cutoff}, coalesce(spend_cents, 0), 0)",
        "later_visits": f"if({before_cutoff}, 0, 1L)",
        "later_spend_cents": f"if({before_cutoff}, 0, coalesce(spend_cents, 0))",
    }
    home_expr = "struct(visited_at, visit_id, home_lon AS lon, home_lat AS lat)"
    return (
        data.read("store_visits")
        .where("customer_id IS NOT NULL")
        .drop("received_at")
        .distinct()
        .groupBy("customer_id", "store_id")
        .agg(
            F.expr(
                f"max(if({before_cutoff} AND {located('home_lon', 'home_lat')}, {home_expr}, NULL)) AS home"
            ),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()),
        )
        .groupBy("customer_id")
        .agg(
            F.expr("max(home) AS home"),
            F.expr("min(struct(-visits, store_id)).store_id AS usual_store_id"),
            *(F.expr(f"sum({name}) AS {name}") for name in metric_exprs),
        )
        .where("visits > 0")
        .selectExpr("* EXCEPT (home)", "home.lon", "home.lat")
    )


def backfill_monthly_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dest_count: int = 6,
    rerun_month: str = "",
) -> DataFrame:
    """Backfill each origin's features as of the start of every month that has visits.

    To avoid data leakage, a change applies only once it has both taken effect and been received.
    The labels are that month's visits and spend. Each month is written as a separate partition
    under ``monthly_features_<dest_count>``. Later runs write only partitions that are missing,
    incomplete or stale (e.g. after late-arriving visits), plus ``rerun_month`` if given (e.g.
    2025-03).
    """
    data = RetailData(spark, data_dir)
    table_dir = f"{resolve_output_folder(spark, out_dir)}/monthly_features_{dest_count}"
    month_start_expr = f"trunc({utc_date('visited_at')}, 'month') AS month_start"
    digests = _compute_input_digests(data, month_start_expr)
    months = {f"month={month.isoformat()[:7]}": month for month in sorted(digests)}
    if rerun_month and f"month={rerun_month}" not in months:
        raise ValueError(f"There are no visits in the month {rerun_month!r}.")

    @at_most_once
    def load_shared_inputs() -> list[DataFrame]:
        visits = data.visits("visited_at", "spend_cents").selectExpr(
            "*", month_start_expr
        )
        origin_visits = data.area_index().join(visits, "half_open")
        inputs = [
            compute_centroids(data.origins(), "origin_id"),
            data.competitors("coname", "naics", "sic"),
            summarise(origin_visits, ["origin_id", "month_start"], _SALES_VARIABLES),
        ]
        return run_concurrently(spark, [partial(checkpoint, df) for df in inputs])

    def write_partition(name: str) -> None:
        write_table(
            _build_monthly_snapshot(
                data, months[name], dest_count, *load_shared_inputs()
            ),
            table_dir,
            name,
        )
        write_table(
            spark.range(0), f"{table_dir}/{name}", f"_inputs-{digests[months[name]]}"
        )

    up_to_date = {
        name
        for name in months.keys() & list_committed_tables(spark, table_dir)
        if f"_inputs-{digests[months[name]]}"
        in list_committed_tables(spark, f"{table_dir}/{name}")
    } - {f"month={rerun_month}"}
    log.info("Keeping the finished months %s", sorted(up_to_date))
    for batch in batched(
        (name for name in months if name not in up_to_date), MAX_CONCURRENT_MONTHS
    ):
        run_concurrently(spark, [partial(write_partition, name) for name in batch])
    if not months:
        return _build_monthly_snapshot(
            data, date.min, dest_count, *load_shared_inputs()
        ).limit(0)
    return spark.read.parquet(*(f"{table_dir}/{name}" for name in months))


def _compute_input_digests(data: RetailData, month_start_expr: str) -> dict[date, str]:
    """Return a digest of the feature and label input rows for each month that has visits."""

    def hash_rows(df: DataFrame, single_month: bool = False) -> DataFrame:
        hash_expr = f"xxhash64(to_json(struct({', '.join(df.columns)}))) AS mark"
        return df.selectExpr(f"{single_month} AS own_month", "month_start", hash_expr)

    visit_columns = "visit_id", "home_lon", "home_lat", "spend_cents"
    row_hashes = [
        hash_rows(
            data.read("store_visits").selectExpr(month_start_expr, *visit_columns),
            single_month=True,
        )
    ]
    known_month_expr = f"trunc({utc_date('greatest(changed_at, received_at)')}, 'month') AS month_start"
    for feed in ("store_changes", "competitor_changes"):
        changes = data.read(feed).selectExpr(
            "*", known_month_expr, "unix_micros(changed_at) AS moment"
        )
        row_hashes.append(hash_rows(changes.drop("changed_at", "received_at")))
    for df in (data.origins(), data.read("stores"), data.competitors()):
        row_hashes.append(hash_rows(df.selectExpr("*", "date(NULL) AS month_start")))
    checksums = (
        reduce(DataFrame.union, row_hashes)
        .distinct()
        .groupBy("own_month", "month_start")
    )
    checksums = checksums.agg(bit_xor("mark")).collect()
    feature_checksums = [
        (since, checksum)
        for single_month, since, checksum in checksums
        if not single_month
    ]
    return {
        month: f"{(label_checksum + sum(x for since, x in feature_checksums if not since or since < month)) % 2**64:016x}"
        for single_month, month, label_checksum in checksums
        if single_month
    }


def _build_monthly_snapshot(
    data: RetailData,
    month: date,
    dest_count: int,
    origins: DataFrame,
    competitors: DataFrame,
    sales: DataFrame,
) -> DataFrame:
    as_of_filter = " AND ".join(
        before(column, month.isoformat()) for column in ("changed_at", "received_at")
    )
    stores = apply_store_changes(
        data.stores(), data.read("store_changes").where(as_of_filter)
    )
    listing = apply_listing_changes(
        competitors, data.read("competitor_changes").where(as_of_filter)
    )
    active_competitors = find_competitors(listing, data.read("stores"))
    features = origins.select(
        "origin_id", "lon", "lat", F.expr(f"DATE '{month}' AS month_start")
    )
    for destinations, id_column, prefix in (
        (stores, "store_id", ""),
        (active_competitors, "business_id", "comp_"),
    ):
        fields = {f"{prefix}dest_id": id_column, f"{prefix}distance_m": "distance_m"}
        features = with_nearest(features, destinations, id_column, dest_count)
        features = features.selectExpr(
            "* EXCEPT (nearest)", *nearest_to_columns(dest_count, fields)
        )
    labels = sales.where(f"month_start = DATE '{month}'").drop("month_start")
    labelled = features.drop("lon", "lat").join(labels, "origin_id", "left")
    return labelled.fillna(0, [variable.name for variable in _SALES_VARIABLES])


def competitor_opening_impact(
    spark: SparkSession, data_dir: str, radius_m: int = 2_000, hours: int = 672
) -> DataFrame:
    """Compare visits and spend from nearby homes before and after each competitor opening.

    A customer is lost if they visited from a nearby home in the ``hours`` before, but not after.
    ``visit_lift`` divides the nearby after/before visit ratio by the same ratio everywhere else,
    so a value below 1 indicates a loss that the overall trend does not explain.
    """
    data = RetailData(spark, data_dir)
    window_micros = hours * MICROS_PER_HOUR
    open_events = data.read("competitor_changes").where(
        f"change_kind = 'open' AND {located()}"
    )
    openings = checkpoint(
        find_competitors(open_events, data.read("stores"))
        .selectExpr(
            "change_id",
            "business_id",
            "lon",
            "lat",
            "unix_micros(changed_at) AS opened",
        )
        .distinct()
    )
    visits = data.visits(
        "customer_id", "spend_cents", "unix_micros(visited_at) AS value"
    )

    # Bucket time by window length so each opening joins to three buckets, not the full history.
    buckets_expr = f"explode(sequence(opened DIV {window_micros} - 1, opened DIV {window_micros} + 1)) AS period"
    pairs = pairs_within(
        openings.selectExpr("change_id", "lon", "lat", "opened", buckets_expr),
        visits.selectExpr("*", f"value DIV {window_micros} AS period"),
        radius_m,
        on=["period"],
    )
    metric_exprs = {
        f"{name}_{suffix}": f"if(value {comparison} opened, {amount}, 0)"
        for name, amount in (("visits", "1L"), ("spend_cents", "spend_cents"))
        for suffix, comparison in (("before", "<"), ("after", ">="))
    }
    nearby_totals = (
        pairs.where(
            f"opened - {window_micros} <= value AND value < opened + {window_micros}"
        )
        .groupBy("change_id", "customer_id")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()))
        .groupBy("change_id")
        .agg(
            F.expr("count(if(visits_after = 0, customer_id, NULL)) AS customers_lost"),
            *(F.expr(f"sum({name}) AS {name}") for name in metric_exprs),
        )
    )

    boundaries_expr = f"posexplode(array(opened - {window_micros}, opened, opened + {window_micros})) AS (edge, value)"
    overall_totals = (
        with_count_below(
            openings.selectExpr("change_id", "business_id", boundaries_expr), visits
        )
        .groupBy("change_id", "business_id")
        .agg(
            F.expr("sum(below * array(-1, 1, 0)[edge]) AS all_before"),
            F.expr("sum(below * array(0, -1, 1)[edge]) AS all_after"),
        )
    )
    trend_expr = "try_divide(all_after - visits_after, all_before - visits_before)"
    return (
        overall_totals.join(nearby_totals, "change_id", "left")
        .fillna(0)
        .selectExpr(
            "change_id",
            "business_id",
            *metric_exprs,
            "customers_lost",
            f"try_divide(try_divide(visits_after, visits_before), {trend_expr}) AS visit_lift",
        )
    )
