"""Top-k lists, conversions to wide and long format, and skew-resistant order statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array

from catchment.functions.sql import quote_all, quoted
from catchment.operators.joins import lookup_join

_VALUES_PER_BUCKET = 4_096


def require_positive_count(k: int) -> None:
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"The count must be a positive integer, not {k!r}.")


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    k: int,
    rank_col: str = "_rank",
) -> DataFrame:
    """Return the first k rows of each group, ranked from 1.

    Spark keeps only k rows per group on the map side, so no task receives a skewed group in full.
    """
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").where(
        f"{rank_col} <= {k}"
    )


def explode_nearest(df: DataFrame) -> DataFrame:
    """Explode ``nearest`` into one row per entry, with its fields and a 1-based ``dest_rank``."""
    other_cols = quote_all(name for name in df.columns if name != "nearest")
    return df.selectExpr(
        *other_cols, "posexplode(nearest) AS (_position, _entry)"
    ).selectExpr(*other_cols, "_position + 1 AS dest_rank", "_entry.*")


def with_target_names(
    results: DataFrame, key: str, targets: DataFrame, target_id: str, name_col: str
) -> DataFrame:
    """Add the target's ``name_col`` to each entry of ``nearest``. ``key`` must be unique per row.

    Names can be arbitrarily long, so they are joined in after the search.
    """
    other_cols = quote_all(
        name for name in results.columns if name not in (key, "nearest")
    )
    names = targets.selectExpr(
        f"{quoted(target_id)} AS _target", f"{quoted(name_col)} AS _name"
    )
    named_entry = col("_entry").withField(quoted(name_col), col("_name"))
    return (
        results.selectExpr(quoted(key), *other_cols, "explode_outer(nearest) AS _entry")
        .join(names, expr(f"_entry.{quoted(target_id)} = _target"), "left")
        .groupBy(quoted(key), *other_cols)
        .agg(sort_array(collect_list(named_entry)).alias("nearest"))
    )


def nearest_to_columns(k: int, fields: Mapping[str, str]) -> list[str]:
    """Build expressions that flatten ``nearest`` fields into ``<name>_1`` to ``<name>_k``.

    The output schema depends on k rather than on the data; missing ranks are null.
    """
    return [
        f"get(nearest, {rank - 1}).{quoted(field)} AS {quoted(f'{name}_{rank}')}"
        for rank in range(1, k + 1)
        for name, field in fields.items()
    ]


def columns_to_nearest(k: int, fields: Mapping[str, str]) -> str:
    """Build an expression that restores ``nearest`` from the ``nearest_to_columns`` output."""
    entries = (
        ", ".join(
            f"{quoted(f'{name}_{rank}')} AS {quoted(field)}"
            for name, field in fields.items()
        )
        for rank in range(1, k + 1)
    )
    structs = ", ".join(f"struct({entry})" for entry in entries)
    return f"filter(array({structs}), entry -> entry.distance_m IS NOT NULL) AS nearest"


def with_count_below(thresholds: DataFrame, values: DataFrame) -> DataFrame:
    """Add a ``below`` column counting the ``values`` less than each row's bigint ``value``.

    Values are counted by digit prefix in base 65,536, and each threshold sums the counts of the
    smaller siblings of its own prefixes. This caps windows at 65,536 rows and avoids a global sort.
    """
    prefixes = ", ".join(f"shiftright(value, {bits})" for bits in (48, 32, 16, 0))
    digits = f"posexplode(array({prefixes})) AS (_digit, _prefix)"
    window = "PARTITION BY _digit, if(_digit = 0, 0, shiftright(_prefix, 16)) ORDER BY _prefix"
    distinct_thresholds = thresholds.select("value").distinct()
    prefix_counts = (
        values.selectExpr("value", "1L AS _rows")
        .union(distinct_thresholds.selectExpr("value", "0L"))
        .selectExpr("_rows", digits)
        .groupBy("_digit", "_prefix")
        .agg(expr("sum(_rows) AS _rows"))
        .selectExpr("_digit", "_prefix", f"sum(_rows) OVER ({window}) - _rows AS below")
    )
    counts_below = (
        lookup_join(
            distinct_thresholds.selectExpr("value", digits),
            prefix_counts,
            ["_digit", "_prefix"],
        )
        .groupBy("value")
        .agg(expr("sum(below) AS below"))
    )
    return lookup_join(thresholds, counts_below, ["value"])


def exact_integer_percentile(
    df: DataFrame, group_col: str, value_col: str, percent: int
) -> DataFrame:
    """Return each group's row ``count`` and the exact nearest-rank percentile of ``value_col``.

    The search first finds the bucket containing the percentile, then the value within it, so
    no window processes more than a few thousand rows of a group.
    """
    counts = (
        df.groupBy(group_col, value_col)
        .agg(expr("count(*) AS _rows"))
        .selectExpr("*", f"floor({value_col} / {_VALUES_PER_BUCKET}) AS _bucket")
    )
    percentile_buckets = (
        counts.groupBy(group_col, "_bucket")
        .agg(expr("sum(_rows) AS _inside"))
        .selectExpr(
            "*",
            f"sum(_inside) OVER (PARTITION BY {group_col}) AS count",
            f"sum(_inside) OVER (PARTITION BY {group_col} ORDER BY _bucket) - _inside AS _before",
        )
        .where(f"100 * _before < {percent} * count")
        .where(f"100 * (_before + _inside) >= {percent} * count")
    )
    cumulative_count = f"_before + sum(_rows) OVER (PARTITION BY {group_col}, _bucket ORDER BY {value_col})"
    return (
        counts.join(percentile_buckets, [group_col, "_bucket"])
        .selectExpr(
            group_col, "count", value_col, "_rows", f"{cumulative_count} AS _so_far"
        )
        .where(f"100 * (_so_far - _rows) < {percent} * count")
        .where(f"100 * _so_far >= {percent} * count")
        .select(group_col, "count", value_col)
    )
