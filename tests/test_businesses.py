from __future__ import annotations

import pytest

from catchment.functions.codes import normalize_brand_name, code_status
from catchment.operators import businesses
from catchment.operators.businesses import (
    validate_code,
    filter_by_code,
    find_competitors,
)
from tests.support import add_row_ids, collect_sorted, table

SCHEMA = "id bigint, coname string, naics string, sic string"
# These companies are made up for the test.
BUSINESSES = add_row_ids(
    [
        ("Rival", "44511001", "054101"),
        ("Rival", "44511001", None),
        (None, "44511001 ", "054101"),
        ("Own", "44511001", "054101"),
        ("own", "445110", "054101"),
        ("Other", None, "54101"),
    ]
)


@pytest.mark.parametrize(
    ("code_type", "code"),
    [
        ("NAICS", "445110"),
        ("NAICS", "4451100A"),
        ("SIC", "54101"),
        ("SIC", "05410½"),
        ("ISIC", "054101"),
    ],
)
def test_rejects_malformed_codes(code_type, code):
    with pytest.raises(ValueError):
        validate_code(code_type, code)


def test_filter_trims_requested_code_but_not_stored_codes(spark):
    filtered_df = filter_by_code(
        table(spark, SCHEMA, BUSINESSES), "NAICS", " 44511001 "
    )
    assert [row[0] for row in collect_sorted(filtered_df)] == [0, 1, 3]


@pytest.mark.parametrize("filter_values", [1_000, 0])
def test_filter_and_join_strategies_return_same_competitors(
    spark, monkeypatch, filter_values
):
    monkeypatch.setattr(businesses, "MAX_FILTER_VALUES", filter_values)
    brand_df = table(
        spark, SCHEMA, add_row_ids([("Own", "44511001", None), (None, None, "054101")])
    )
    for match, expected_ids in (("any", [0, 1, 2, 4]), ("all", [0])):
        competitors_df = find_competitors(
            table(spark, SCHEMA, BUSINESSES), brand_df, match
        )
        assert collect_sorted(competitors_df) == [
            BUSINESSES[row_id] for row_id in expected_ids
        ]


def test_brand_without_stores_has_no_competitors(spark):
    assert (
        find_competitors(
            table(spark, SCHEMA, BUSINESSES), table(spark, SCHEMA, [])
        ).collect()
        == []
    )


def test_code_validation_and_name_normalization_use_ascii_rules_and_trim_only_spaces(
    spark,
):
    cases = [
        (None, "missing", None),
        ("  ", "missing", None),
        ("054101\n", "not_numeric", "054101\n"),
        ("０５４１０１", "not_numeric", "０５４１０１"),
        (" épicerie", "not_numeric", "éPICERIE"),
        (" 54101", "wrong_length", "54101"),
        (" 054101", "padded", "054101"),
        ("054101", "ok", "054101"),
    ]
    result_df = table(spark, "text string", cases).selectExpr(
        "text", code_status("text", "6"), normalize_brand_name("text")
    )
    assert [tuple(row) for row in result_df.collect()] == cases
