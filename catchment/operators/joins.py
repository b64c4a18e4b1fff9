"""Skew-aware joins for tables in which one key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from catchment.functions.sql import quote_all, compute_once, quoted
from catchment.session import BROADCAST_ROWS


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table, such as an aggregate, with at most one row per join key.

    Adaptive query execution does not split a skewed key if the join shares its partitioning with
    an adjacent aggregation. Recreating the key columns before and after the join isolates it.
    """
    return _reset_key_partitioning(
        rows.join(_reset_key_partitioning(lookup_df, join_keys), list(join_keys), how),
        join_keys,
    )


def _reset_key_partitioning(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Recreate ``key_cols`` so that Spark no longer treats the rows as partitioned by them."""
    value_cols = quote_all(name for name in df.columns if name not in key_cols)
    return df.selectExpr(
        compute_once(**{name: quoted(name) for name in key_cols}), *value_cols
    )


def semi_join(
    rows: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key occurs at least once in ``other_df``."""
    return lookup_join(
        rows, other_df.select(*quote_all(join_keys)).distinct(), join_keys, "left_semi"
    )


def prefilter_by_keys(rows: DataFrame, key_col: str, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose integer ``key_col`` is in ``keys_df``, plus a few false positives.

    This avoids shuffling unmatched rows in a later join. ``keys_df`` must have a single column,
    which is hashed into a bitmap small enough to broadcast regardless of the number of keys.
    """
    num_words = BROADCAST_ROWS.of(rows.sparkSession)
    if not num_words:
        return rows

    def bit_position_exprs(column: str) -> tuple[str, str]:
        hashed = f"xxhash64(bigint({quoted(column)}))"
        return (
            f"pmod(shiftright({hashed}, 6), {num_words})",
            f"shiftleft(1L, int({hashed} & 63))",
        )

    word_index, bit_mask = bit_position_exprs(*keys_df.columns)
    bitmap = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    word_index, bit_mask = bit_position_exprs(key_col)
    is_set = expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0")
    return rows.join(bitmap.hint("broadcast"), is_set, "left_semi")
