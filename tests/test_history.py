from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from catchment.operators.ranking import with_count_below
from catchment.plain_sql import statement
from catchment.plans.history import backfill_monthly_features, build_customer_table
from tests.support import open_tables, collect_sorted, table


def test_backfill_rewrites_only_requested_and_incomplete_partitions(
    spark, tiny_data_dir, tmp_path
):
    def backfill(**options) -> tuple[list, dict]:
        rows = collect_sorted(
            backfill_monthly_features(spark, tiny_data_dir, str(tmp_path), **options)
        )
        return rows, {
            partition.name: set(partition.iterdir())
            for partition in tmp_path.glob("*/month=*")
        }

    rows, files = backfill()
    (tmp_path / "monthly_features_6" / "month=2025-02" / "_SUCCESS").unlink()
    rerun_rows, rerun_files = backfill(rerun_month="2025-05")
    assert rerun_rows == rows
    assert {name for name in files if files[name] != rerun_files[name]} == {
        "month=2025-02",
        "month=2025-05",
    }
    with pytest.raises(ValueError, match="no visits"):
        backfill(rerun_month="1999-01")


def test_backfill_rewrites_only_partitions_with_new_visits(
    spark, tiny_data_dir, tmp_path
):
    for name in (
        "geographies",
        "stores",
        "businesses",
        "store_changes",
        "competitor_changes",
    ):
        os.symlink(f"{tiny_data_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    visits = pq.read_table(f"{tiny_data_dir}/store_visits.parquet")
    visit_dates = visits["visited_at"].to_numpy().astype("datetime64[D]").astype(str)

    def backfill(cutoff: str) -> tuple[list, list]:
        pq.write_table(
            visits.filter(visit_dates < cutoff), tmp_path / "store_visits.parquet"
        )
        rows = collect_sorted(
            backfill_monthly_features(spark, str(tmp_path), f"{tmp_path}/out")
        )
        return rows, sorted(tmp_path.glob("out/*/month=2025-01/*.parquet"))

    (initial_rows, jan_files), (rerun_rows, rerun_jan_files) = backfill(
        "2025-02-15"
    ), backfill("2025-03-01")
    expected = open_tables(tiny_data_dir).sql(statement("backfill_monthly_features"))
    assert (
        initial_rows
        != rerun_rows
        == sorted(expected.filter("month_start < '2025-03-01'").fetchall())
    )
    assert jan_files and jan_files == rerun_jan_files


def test_visits_after_cutoff_affect_only_labels(spark, tiny_data_dir, tmp_path):
    for name in (
        "geographies",
        "block_points",
        "variable_catalog",
        "stores",
        "businesses",
    ):
        os.symlink(f"{tiny_data_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    pre_cutoff_query = "FROM store_visits WHERE epoch(visited_at) < epoch(TIMESTAMP '2025-02-10 10:00')"
    schema = pq.read_schema(f"{tiny_data_dir}/store_visits.parquet")
    visits = pa.table(open_tables(tiny_data_dir).sql(pre_cutoff_query)).cast(schema)
    pq.write_table(visits, tmp_path / "store_visits.parquet")
    full_rows, pre_cutoff_rows = (
        collect_sorted(
            build_customer_table(spark, input_dir, cutoff="2025-02-10T12:00+02:00")
        )
        for input_dir in (tiny_data_dir, str(tmp_path))
    )
    assert [(*row[:-2], 0, 0) for row in full_rows] == pre_cutoff_rows != full_rows


def test_count_below_is_exact_across_radix_boundaries_and_signs(spark):
    boundaries = [0, 1, 2**16 - 1, 2**16, 2**32, 2**48 + 5, 2**63 - 1]
    values = [*boundaries, *(-value - 1 for value in boundaries), *[2**16] * 50]
    thresholds = table(
        spark, "value bigint", [(threshold,) for threshold in [*values, 7, -7]]
    )
    actual = with_count_below(
        thresholds, table(spark, "value bigint", [(value,) for value in values])
    )
    assert all(
        count == sum(value < threshold for value in values)
        for threshold, count in actual.collect()
    )
