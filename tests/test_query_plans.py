"""Tests for the query plan properties that jobs need to scale to large tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from catchment.operators.containment import points_in_polygons
from catchment.operators.joins import lookup_join
from catchment.operators.nearest import PointIndex, with_nearest
from catchment.operators.radius import pairs_within, aggregate_within_radius
from catchment.plans.geographies import standard_geography_layer
from catchment.plans.inputs import RetailData
from catchment.session import BROADCAST_ROWS
from catchment.sources.workspace import get_shared_folder
from tests.support import POLYGON_SCHEMA, box, table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_large_spatial_joins_are_equi_joins_in_the_jvm(cramped, tiny_data_dir, plan_of):
    data = RetailData(cramped, tiny_data_dir)
    for joined in (
        points_in_polygons(data.residents(), data.origins(), "half_open"),
        pairs_within(data.stores(), data.residents(), 1_000),
        aggregate_within_radius(
            data.stores(), data.residents(), {"people": "population"}, [5_000]
        ),
    ):
        plan = plan_of(joined)
        assert "SortMergeJoin" in plan
        assert not any(
            operator in plan
            for operator in ("Cartesian", "Broadcast", "Python", "SinglePartition")
        )


def test_aqe_splits_skewed_partitions_in_lookup_and_spatial_joins(spark, plan_of):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 100)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    points = session.range(0, 60_000, 1, 8).selectExpr(
        "id",
        "if(id < 20000, 0.5D, sin(id)) AS lon",
        "if(id < 20000, 0.5D, cos(id)) AS lat",
    )
    keyed = points.selectExpr("id", "floor(lon * 1e6) AS key")
    squares = [
        [box(x / 4, y / 4, x / 4 + 0.25, y / 4 + 0.25)]
        for x in range(4)
        for y in range(4)
    ]
    for joined in (
        lookup_join(keyed, keyed.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum("id", "count"),
        points_in_polygons(
            points, table(session, POLYGON_SCHEMA, enumerate(squares)), "half_open"
        ),
    ):
        joined.toArrow()
        assert "skew=true" in plan_of(joined)


def test_nearest_with_few_targets_avoids_a_shuffle(spark, tiny_data_dir, plan_of):
    data = RetailData(spark, tiny_data_dir)
    assert "Exchange" not in plan_of(
        with_nearest(data.residents(), data.stores(), "store_id", 6)
    )


def test_large_target_table_is_computed_once_and_stays_distributed(spark, event_log):
    session = spark.newSession()
    rows_computed = spark.sparkContext.accumulator(0)
    session.conf.set(BROADCAST_ROWS.key, 10_000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    targets = session.range(0, 80_000, 1, 8).selectExpr(
        "id", "sin(id) AS lon", "cos(id) AS lat"
    )
    with event_log() as tasks:
        PointIndex(targets.mapInArrow(count_rows, targets.schema), "id", 1)
    assert rows_computed.value == 80_000
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 20_000
    )


def test_competitor_filter_is_pushed_down(spark, tiny_data_dir, plan_of):
    plan = plan_of(RetailData(spark, tiny_data_dir).competitors())
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert "naics" in pushed_filters and "Join" not in plan and "notes" not in plan


def test_geography_level_is_registered_as_a_view_with_filter_pushdown(
    spark, tiny_data_dir, plan_of
):
    standard_geography_layer(spark, tiny_data_dir, "Place/City")
    layer = spark.table("`Place/City`")
    assert "rings" in layer.columns and "EqualTo(geo_level,Place/City)" in plan_of(
        layer
    )


def test_shared_folder_requires_a_checkpoint_dir_on_a_cluster(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
