from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from catchment.functions.curve import curve_position
from catchment.operators.intersection import find_intersecting_polygons
from catchment.plans.geographies import geography_in_aoi, standard_geography_layer
from catchment.plans.inputs import RetailData
from catchment.plans.layers import save_searchable_layers, search_saved_layers
from catchment.plans.listings import businesses_by_naics, competitors_in_aoi
from catchment.sources.layers import (
    LayerStore,
    filter_by_windows,
    compute_search_windows,
    write_features,
)
from tests import brute
from tests.support import (
    POINT_SCHEMA,
    POLYGON_SCHEMA,
    box,
    add_row_ids,
    collect_sorted,
    table,
)

SQUARE_SQL = """array(transform(array(0, 1, 3, 2, 0), corner -> named_struct(
    'lon', lon + side * (corner DIV 2), 'lat', lat + side * (corner % 2))))"""


def test_consecutive_curve_positions_are_adjacent_cells(spark):
    cell_size = 360 / 2**13
    cells = spark.range(1_024).selectExpr("id % 32 AS x", "id DIV 32 AS y")
    position_expr = curve_position(
        f"(x + 0.5) * {cell_size}D", f"(y + 0.5) * {cell_size}D"
    )
    ordered_cells = np.array(collect_sorted(cells.selectExpr(position_expr, "x", "y")))
    assert (np.abs(np.diff(ordered_cells[:, 1:], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("geometry", [("lon", "lat"), (f"{SQUARE_SQL} AS rings",)])
def test_small_search_window_skips_most_rows(spark, tmp_path, event_log, geometry):
    features = spark.range(0, 200_000, 1, 4).selectExpr(
        "id",
        "if(id % 997 = 0, double('nan'), 40 * rand(1)) AS lon",
        "40 * rand(2) AS lat",
        f"{len(geometry) == 1}::int * if(id % 1000 = 1, 30D, 0.01D) AS side",
    )
    saved = write_features(
        features.selectExpr("id", *geometry), str(tmp_path), "layer", 150_000
    )
    assert saved.count() == 200_000 and len(saved.inputFiles()) > 1
    windows = compute_search_windows(
        table(spark, POLYGON_SCHEMA, [(1, [box(3, 3, 4, 4), box(3, 4.5, 4, 5)])])
    )
    with event_log() as tasks:
        actual = collect_sorted(
            filter_by_windows(spark.read.parquet(f"{tmp_path}/layer"), windows).select(
                "id"
            )
        )
    lat_filter = "(lat <= 4 AND lat + side >= 3 OR lat <= 5 AND lat + side >= 4.5)"
    assert actual == collect_sorted(
        features.where(f"lon <= 4 AND lon + side >= 3 AND {lat_filter}").select("id")
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 0.15 * 200_000


def test_write_features_keeps_rows_without_geometry(spark, tmp_path):
    for schema, rows in (
        (POINT_SCHEMA, brute.INVALID_COORDINATES),
        (POLYGON_SCHEMA, [(None,), ([],), ([[]],)]),
    ):
        saved = write_features(
            table(spark, schema, add_row_ids(rows)), str(tmp_path), "layer"
        )
        assert repr(collect_sorted(saved)) == repr(add_row_ids(rows))


def test_overwrite_and_search_access_only_the_selected_partition(
    spark, tiny_data_dir, tmp_path, capsys
):
    def list_files() -> set:
        return set(tmp_path.glob("*/**/*.parquet"))

    def search(**kwargs) -> list[tuple]:
        result = search_saved_layers(
            spark, tiny_data_dir, layers_dir=str(tmp_path), **kwargs
        )
        return collect_sorted(result)

    save_searchable_layers(spark, tiny_data_dir, str(tmp_path))
    files_before, all_rows = list_files(), search()
    save_searchable_layers(spark, tiny_data_dir, str(tmp_path), ["Place/City"])
    assert {path.parent.name for path in files_before ^ list_files()} == {
        "geo_level=Place%2FCity"
    }
    standard_geography_layer(spark, str(tmp_path), "Tract").explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    (partition_filters,) = (
        line for line in plan if line.startswith("PartitionFilters")
    )
    assert "Tract" in partition_filters

    for other_layer_file in files_before & list_files():
        # Corrupt the other layers so that reading any of them fails the test.
        other_layer_file.write_text("not Parquet")
    assert (
        []
        != search(layers=["Place/City"])
        == [r for r in all_rows if r[1] == "Place/City"]
    )
    with pytest.raises(ValueError, match="has Point"):
        search(aoi_layer=f"{tiny_data_dir}/stores.parquet")
    with pytest.raises(ValueError, match="Unknown layers"):
        search(layers=["tract"])


def test_saved_layers_and_source_tables_give_the_same_results(
    spark, tiny_data_dir, tmp_path
):
    layers_dir = f"{tmp_path}/layers"
    save_searchable_layers(spark, tiny_data_dir, layers_dir)
    for job in (
        businesses_by_naics,
        competitors_in_aoi,
        geography_in_aoi,
        standard_geography_layer,
    ):
        expected = collect_sorted(job(spark, tiny_data_dir))
        assert (
            collect_sorted(job(spark, tiny_data_dir, layers_dir=layers_dir))
            == expected
            != []
        )
    data = RetailData(spark, tiny_data_dir)
    assert data.around_aoi("businesses", layers_dir).count() < data.businesses().count()


def test_overwriting_with_no_rows_clears_the_layer(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path), "kind")
    points = table(
        spark,
        f"{POINT_SCHEMA}, kind string",
        [(1, 1.0, 1.0, "007"), (2, 2.0, 2.0, "a=b")],
    )
    store.save(points)
    store.save(points.limit(0), only=["a=b"])
    assert (
        collect_sorted(store.read()) == [(1, 1.0, 1.0, "007")]
        and store.read(["absent"]) is None
    )
    assert pq.read_table(tmp_path / "kind=007").column_names == ["id", "lon", "lat"]


def test_intersection_matches_overlapping_containing_and_touching_polygons(cramped):
    def make_triangles(seed: int) -> list:
        rng = np.random.default_rng(seed)
        origins = rng.integers(0, 20, (2, 25))
        sizes = rng.choice([-3, -1, 1, 2, 5], (2, 25))
        samples = np.vstack([origins, sizes]).T.tolist()
        return [[[(x, y), (x, y + h), (x + w, y), (x, y)]] for x, y, w, h in samples]

    def intersects(a, b) -> bool:
        def orient(p, q, r) -> int:
            return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])

        edges_a, edges_b = (
            [e for ring in rings or [] for e in pairwise(ring)] for rings in (a, b)
        )
        return any(
            brute.covers(b, *p)
            or brute.covers(a, *r)
            or max(orient(p, q, r) * orient(p, q, s), orient(r, s, p) * orient(r, s, q))
            < 0
            for p, q in edges_a
            for r, s in edges_b
        )

    polygon_with_hole = [box(-5, -5, 30, 30), box(2, 2, 18, 18)[::-1]]
    left = [*make_triangles(1), polygon_with_hole, None]
    right = [*make_triangles(2), [box(8, 8, 17, 17)], []]
    tables = [
        table(cramped, POLYGON_SCHEMA, enumerate(polygons))
        for polygons in (left, right)
    ]
    result = find_intersecting_polygons(
        tables[0], "area", tables[1].toDF("other", "rings"), "other", 12
    )
    assert collect_sorted(result) == [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if intersects(a, b)
    ]
