from __future__ import annotations

from catchment.operators.containment import PolygonIndex
from catchment.operators.joins import prefilter_by_keys
from catchment.session import BROADCAST_ROWS
from tests.support import POLYGON_SCHEMA, box, collect_sorted, table


def test_prefilter_keeps_all_rows_with_matching_keys(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, 20)
    keys = session.range(-5_000, 5_000, 100).selectExpr("int(id) AS wanted")
    retained_keys = {
        key
        for (key,) in prefilter_by_keys(
            session.range(-5_000, 5_000), "id", keys
        ).collect()
    }
    assert (
        retained_keys >= set(range(-5_000, 5_000, 100)) and len(retained_keys) < 1_500
    )


def test_points_far_from_all_polygons_are_not_shuffled(spark, event_log):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, 20)
    squares = [(n, [box(n, 0.0, n + 0.5, 0.5)]) for n in range(10)]
    index = PolygonIndex(table(session, POLYGON_SCHEMA, squares))
    points = session.range(8_000).selectExpr(
        "id", "id % 100 + 0.25D AS lon", "id DIV 100 + 0.25D AS lat"
    )
    with event_log() as tasks:
        matches = collect_sorted(index.join(points, "closed").select("id", "area"))
    assert matches == [(n, n) for n in range(10)]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 800
    )
