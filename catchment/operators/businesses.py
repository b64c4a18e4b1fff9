"""Filter business listings by industry."""

from __future__ import annotations

import re
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnull

from catchment.functions.codes import CODE_DIGITS
from catchment.functions.sql import quote_all
from catchment.operators.joins import semi_join, lookup_join
from catchment.sources.workspace import checkpoint

# Brands with at most this many distinct codes and names use a filter pushed down to the Parquet scan.
MAX_FILTER_VALUES = 1_000

_BRAND_FIELDS = ("naics", "sic", "coname")


def validate_code(code_type: str, code: str) -> str:
    """Validate that ``code`` is a full NAICS or SIC code of ASCII digits and return it trimmed."""
    if code_type not in CODE_DIGITS:
        raise ValueError(f"The code type must be NAICS or SIC, not {code_type!r}.")
    digits = CODE_DIGITS[code_type]
    if not re.fullmatch(f"[0-9]{{{digits}}}", code.strip()):
        raise ValueError(
            f"A {code_type} code has exactly {digits} digits; {code!r} does not."
        )
    return code.strip()


def filter_by_code(businesses: DataFrame, code_type: str, code: str) -> DataFrame:
    """Return businesses whose stored code equals ``code`` exactly; prefixes do not match."""
    validated_code = validate_code(code_type, code)
    return businesses.where(f"{code_type.lower()} = '{validated_code}'")


def find_competitors(
    businesses: DataFrame, brand: DataFrame, match: Literal["any", "all"] = "any"
) -> DataFrame:
    """Return businesses in a brand's industries, excluding those with one of the brand's names.

    ``any`` requires the NAICS or SIC code to occur among the brand's outlets; ``all`` requires
    both. Strings are compared exactly and nulls never match, so a business with a null name can
    be a competitor. ``businesses`` may be a streaming DataFrame.
    """
    if match not in ("any", "all"):
        raise ValueError(f"match must be 'any' or 'all', not {match!r}.")
    columns = quote_all(businesses.columns)
    brand_values = (
        brand.unpivot([], list(_BRAND_FIELDS), "field", "value").dropna().distinct()
    )
    filter_values = brand_values.take(MAX_FILTER_VALUES + 1)
    predicates = {}
    for field in _BRAND_FIELDS:
        if len(filter_values) <= MAX_FILTER_VALUES:
            predicates[field] = col(field).isin(
                sorted(value for name, value in filter_values if name == field)
            )
        else:
            field_values = brand_values.where(f"field = '{field}'").selectExpr(
                f"value AS _{field}"
            )
            businesses = businesses.join(
                field_values, expr(f"{field} = _{field}"), "left"
            )
            predicates[field] = col(f"_{field}").isNotNull()
    matches_naics, matches_sic, matches_name = (
        predicates[field] for field in _BRAND_FIELDS
    )
    in_industry = (
        matches_naics | matches_sic if match == "any" else matches_naics & matches_sic
    )
    return businesses.where(
        in_industry & (isnull("coname") | ~matches_name)
    ).selectExpr(*columns)


def find_largest_chain(businesses: DataFrame) -> str | None:
    """Return the most common business name, breaking ties by name, or None if there are no names."""
    named_businesses = (
        businesses.where("coname IS NOT NULL")
        .select("business_id", "coname")
        .distinct()
    )
    largest = (
        named_businesses.groupBy("coname")
        .count()
        .orderBy(desc("count"), "coname")
        .first()
    )
    return largest and largest["coname"]


def count_competitors_by_chain(businesses: DataFrame, min_outlets: int) -> DataFrame:
    """Count each chain's competitors that match on either code and on both codes.

    Avoids joining individual businesses to chains by pre-aggregating to counts per code pair and
    deriving the "either code" count by inclusion-exclusion. ``businesses`` must be deduplicated.
    """
    counts = checkpoint(
        businesses.groupBy("coname", "naics", "sic").agg(expr("count(*) AS n"))
    )
    counts = counts.selectExpr(
        "coname", "'NAICS ' || naics AS naics", "'SIC ' || sic AS sic", "n"
    )
    chains = (
        counts.where("coname != ''")
        .groupBy("coname")
        .agg(
            expr("sum(n) AS outlets"),
            expr("sum(if(naics IS NULL AND sic IS NULL, 0, n)) AS own_any"),
            expr("sum(if(naics IS NULL OR sic IS NULL, 0, n)) AS own_both"),
        )
        .where(f"outlets >= {min_outlets}")
    )
    exploded_codes = counts.selectExpr(
        "coname", "n", "explode(array_compact(array(naics, sic))) AS code"
    )
    chain_codes = checkpoint(
        semi_join(exploded_codes, chains, ["coname"])
        .select("coname", "code")
        .distinct()
    )
    code_totals = lookup_join(
        chain_codes, exploded_codes.groupBy("code").agg(expr("sum(n) AS n")), ["code"]
    )
    match_counts = (
        code_totals.selectExpr("coname", "n AS on_any", "0L AS on_both")
        .union(_join_on_both_codes(counts, chain_codes).selectExpr("coname", "-n", "n"))
        .groupBy("coname")
        .agg(expr("sum(on_any) AS on_any"), expr("sum(on_both) AS on_both"))
    )
    return chains.join(match_counts, "coname", "left").selectExpr(
        "coname",
        "outlets",
        "coalesce(on_any, 0) - own_any AS competitors_any",
        "coalesce(on_both, 0) - own_both AS competitors_both",
    )


def _join_on_both_codes(counts: DataFrame, chain_codes: DataFrame) -> DataFrame:
    """Join each (NAICS, SIC) pair and its count ``n`` to the chains that have both codes.

    The rarer code is used as the first join key to limit fan-out. Otherwise every pair of a
    common code and a mistyped one would join to all chains with the common code.
    """
    pairs = (
        counts.dropna(subset=["naics", "sic"])
        .groupBy("naics", "sic")
        .agg(expr("sum(n) AS n"))
    )
    chains_per_code = chain_codes.groupBy("code").count()
    for code_col in ("naics", "sic"):
        pairs = lookup_join(
            pairs,
            chains_per_code.toDF(code_col, f"{code_col}_chains"),
            [code_col],
            "inner",
        )
    by_rarer_code = pairs.selectExpr(
        "n",
        "if(naics_chains <= sic_chains, naics, sic) AS code",
        "if(naics_chains <= sic_chains, sic, naics) AS other",
    )
    return by_rarer_code.join(chain_codes, "code").join(
        chain_codes.toDF("coname", "other"), ["coname", "other"]
    )
