"""End-to-end tests of every job against brute-force SQL or its expected invariants."""

from __future__ import annotations

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import numpy as np
import pyarrow.parquet as pq
import pytest

from catchment.cli import jobs
from catchment.operators.learning import FeatureModel
from catchment.plain_sql import statement, render_query
from catchment.session import BROADCAST_ROWS, REGION_TILES, TILE_ROWS
from tests import brute
from tests.support import assert_same_table, open_tables, vertices


def of(*names: str):
    return pytest.mark.parametrize("job", names)


@pytest.fixture(scope="module")
def out_root(tmp_path_factory):
    return tmp_path_factory.mktemp("jobs")


@pytest.fixture(scope="module")
def running(request, spark, data_dir, out_root):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name: str):
        job = jobs()[name]
        writes_output = "out_dir" in signature(job).parameters
        return job(
            spark, data_dir, *([str(out_root / name)] if writes_output else [])
        ).toArrow()

    selected = [item for item in request.session.items if "result" in item.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        names = dict.fromkeys(item.callspec.params["job"] for item in selected)
        yield {name: pool.submit(run_job, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, job):
    return running[job].result()


@pytest.fixture
def saved(out_root, job, result):
    return out_root / job


@pytest.fixture(scope="module")
def tiled(spark):
    """Return a session that disables broadcasts and splits even tiny tables into several tiles."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, 0)
    session.conf.set(TILE_ROWS.key, 100)
    session.conf.set(REGION_TILES.key, 3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def tables(data_dir):
    return open_tables(data_dir)


@pytest.fixture(scope="module")
def sql(tables):
    return lambda query: tables.sql(render_query(query))


@pytest.fixture(scope="module")
def systems(sql):
    return {
        row["wkid"]: row
        for row in sql("FROM coordinate_systems").to_arrow_table().to_pylist()
    }


@pytest.fixture(scope="module")
def uploads(sql, systems):
    rows = sql("FROM uploaded_features").to_arrow_table().to_pylist()
    fields = ("status", "kind", "wkid", "parts")
    return {
        row["objectid"]: row
        | dict(zip(fields, brute.parse_shape(row["shape_json"], systems)))
        for row in rows
    }


@pytest.fixture(scope="module")
def market_polygons(sql):
    return [
        vertices(rings)
        for (rings,) in sql("SELECT rings FROM market_areas").fetchall()
        if rings
    ]


def to_sorted_tuples(table) -> list[tuple]:
    return sorted(tuple(row.values()) for row in table.to_pylist())


def relative_error(predicted, actual) -> float:
    return ((predicted - actual) ** 2).mean() / np.var(actual)


CUSTOMER_COUNT_SQL = """
    SELECT origin_id, count(DISTINCT customer_id)
    FROM centres LEFT JOIN (homes JOIN in_origin USING (lon, lat)) USING (origin_id) GROUP BY 1"""


@of("businesses_by_naics", "businesses_by_sic", "competitors_in_aoi")
def test_selected_businesses_are_saved_with_all_fields(result, saved, tables):
    (output_dir,) = saved.glob("businesses_*")
    assert (
        pq.read_table(output_dir).column_names == tables.sql("FROM businesses").columns
    )
    assert len(pq.read_table(output_dir)) == len(result)


@of("aoi_mask")
def test_mask_is_complement_of_market_union(result, market_polygons):
    area, perimeter = brute.union_measures(market_polygons)
    assert to_sorted_tuples(result) == [
        pytest.approx((64_800 - area, area, 1_080 + perimeter), rel=1e-8)
    ]


@of("erase_markets_from_tracts")
def test_remaining_tract_area_excludes_markets(result, sql, market_polygons):
    tracts = dict(
        sql(
            "SELECT geo_id, rings FROM geographies WHERE geo_level = 'Tract' AND len(rings) > 0"
        ).fetchall()
    )
    assert sorted(result["geo_id"].to_pylist()) == sorted(tracts)
    extents = [np.concatenate(rings) for rings in market_polygons]
    extents, union_areas = [(points.min(0), points.max(0)) for points in extents], {}
    for geo_id, total_area, remaining_area in to_sorted_tuples(result):
        tract = vertices(tracts[geo_id])
        tract_min, tract_max = np.concatenate(tract).min(0), np.concatenate(tract).max(
            0
        )
        candidates = tuple(
            i
            for i, (low, high) in enumerate(extents)
            if (low <= tract_max).all() and (high >= tract_min).all()
        )
        markets = [market_polygons[i] for i in candidates]
        if candidates not in union_areas:
            union_areas[candidates] = brute.union_measures(markets)[0]
        expected_area = (
            brute.union_measures([tract, *markets])[0] - union_areas[candidates]
        )
        assert remaining_area == pytest.approx(expected_area, abs=1.01e-6 * total_area)
        assert candidates or remaining_area == total_area


@of("territories_outside_markets")
def test_territories_equal_dma_minus_markets(result, sql, market_polygons):
    market_area, _ = brute.union_measures(market_polygons)
    territories = to_sorted_tuples(result)
    dmas = sql("SELECT area_id, rings FROM areas WHERE layer = 'DMA'")
    for dma_id, rings in dmas.fetchall():
        dma_territories = [row[1:] for row in territories if row[0] == dma_id]
        areas = [area for _, _, area, _, _ in dma_territories]
        assert [row[0] for row in dma_territories] == list(
            range(1, len(dma_territories) + 1)
        )
        assert areas == sorted(areas, reverse=True)
        expected_area = (
            brute.union_measures([*market_polygons, vertices(rings)])[0] - market_area
        )
        assert sum(areas) == pytest.approx(expected_area, abs=1e-8)
        for _, hole_count, area, perimeter, territory_rings in dma_territories:
            assert brute.union_measures([vertices(territory_rings)]) == pytest.approx(
                (area, perimeter)
            )
            outer, *inner = vertices(territory_rings)
            assert len(inner) == hole_count and all(
                brute.covers([outer], *ring[0]) for ring in inner
            )
            assert all(len(set(ring)) == len(ring) - 1 for ring in (outer, *inner))


@of("territories_outside_markets")
def test_saved_territories_can_be_used_as_aoi(result, saved, sql, spark, data_dir):
    layer = str(saved / "territories")
    geo_ids = jobs()["geography_in_aoi"](spark, data_dir, aoi_layer=layer).toArrow()[
        "geo_id"
    ]
    polygons = [vertices(rings) for rings in result["rings"].to_pylist()]
    assert sorted(geo_ids.to_pylist()) == [
        origin
        for origin, *centre in sorted(sql("FROM centres").fetchall())
        if any(brute.covers(rings, *centre) for rings in polygons)
    ]


@of("ingest_uploaded_shapes")
def test_shapes_are_validated_and_round_trip_unchanged(result, saved, uploads):
    expected = []
    for object_id, shape in uploads.items():
        extent = [None] * 5
        if shape["status"] == "ok":
            points = np.concatenate(shape["parts"])
            extent = [len(points), *points.min(0), *points.max(0)]
        expected.append(
            (object_id, shape["status"], shape["kind"], shape["wkid"], *extent)
        )
    assert to_sorted_tuples(result) == sorted(expected)
    for row in pq.read_table(saved / "uploaded_shapes").to_pylist():
        assert [[(v["x"], v["y"]) for v in part] for part in row["parts"]] == uploads[
            row["objectid"]
        ]["parts"]
    for row in pq.read_table(saved / "uploaded_shapes_quarantine").to_pylist():
        assert row["shape_json"] == uploads[row["objectid"]]["shape_json"]


@of("layer_geometry_report")
def test_layer_report_summarises_parseable_shapes(result, uploads):
    expected = []
    for layer in {shape["layer_name"] for shape in uploads.values()}:
        shapes = [shape for shape in uploads.values() if shape["layer_name"] == layer]
        counts = Counter(shape["kind"] for shape in shapes)
        geom_types = set(counts) - {None}
        wkids = {shape["wkid"] for shape in shapes if shape["kind"]}
        layer_type = "Mixed" if len(geom_types) > 1 else next(iter(geom_types), "None")
        type_counts = [counts[name] for name in ("Point", "Polyline", "Polygon", None)]
        all_polygons = layer_type == "Polygon" and not counts[None]
        expected.append(
            (
                layer,
                *type_counts,
                layer_type,
                len(wkids - {None}),
                wkids == {4326},
                all_polygons,
            )
        )
    assert to_sorted_tuples(result) == sorted(expected)


@of("reproject_to_wgs84")
def test_reprojection_round_trips_to_uploaded_vertices(result, saved, uploads, systems):
    reprojected = defaultdict(list)
    for key, *vertex in to_sorted_tuples(result):
        reprojected[key].append(vertex)
    assert reprojected.keys() == {
        key for key, shape in uploads.items() if shape["status"] == "ok"
    }
    for key, rows in reprojected.items():
        shape, crs = uploads[key], systems[uploads[key]["wkid"]]
        expected_indices = [
            [r, v]
            for r, part in enumerate(shape["parts"], 1)
            for v in range(1, len(part) + 1)
        ]
        assert [row[:2] for row in rows] == expected_indices
        round_tripped = np.column_stack(brute.project(crs, *np.array(rows)[:, 2:].T))
        error = np.abs(round_tripped - np.concatenate(shape["parts"])).max()
        assert error <= (1e-9 if crs["projection"] == "geographic" else 1e-4)
        assert error == 0 or shape["wkid"] != 4326
    unknown_wkid_ids = sorted(
        key for key, shape in uploads.items() if shape["status"] == "unknown_wkid"
    )
    assert (
        sorted(pq.read_table(saved / "unknown_wkid")["objectid"].to_pylist())
        == unknown_wkid_ids
    )


def get_exportable_shapes(uploads, layer: str, geom_type: str) -> dict[str, dict]:
    shapes = [shape for shape in uploads.values() if shape["layer_name"] == layer]
    id_counts = Counter(shape["feature_id"] for shape in shapes)
    valid_ids = {
        fid
        for fid, n in id_counts.items()
        if n == 1 and fid and fid.isascii() and fid.isdigit()
    }
    valid_shapes = (
        shape
        for shape in shapes
        if (shape["status"], shape["kind"]) == ("ok", geom_type)
    )
    return {
        shape["feature_id"]: shape
        for shape in valid_shapes
        if shape["feature_id"] in valid_ids
    }


@of("export_for_ml")
def test_exports_valid_rows_and_quarantines_invalid_rows(
    result, saved, uploads, systems
):
    layers = {
        "location": ("planned_stores", "Point"),
        "location_competition": ("competitor_survey", "Point"),
        "origin_geography": ("trade_areas", "Polygon"),
    }
    expected = {
        (name, feature_id): shape
        for name, layer in layers.items()
        for feature_id, shape in get_exportable_shapes(uploads, *layer).items()
    }
    assert [row[:2] for row in to_sorted_tuples(result)] == sorted(expected)
    for name, feature_id, brand, vertex_count, *extent in to_sorted_tuples(result):
        shape = expected[name, feature_id]
        points = np.concatenate(shape["parts"])
        assert brand == (
            shape["feature_name"] if name == "location_competition" else None
        )
        assert vertex_count == len(points)
        lon_lat = brute.unproject(systems[shape["wkid"]], points)
        tolerance = 0 if shape["wkid"] == 4326 else 1e-8
        assert extent == pytest.approx(
            [*lon_lat.min(0), *lon_lat.max(0)], abs=tolerance
        )
    input_count = sum(
        shape["layer_name"] in dict(layers.values()) for shape in uploads.values()
    )
    assert len(pq.read_table(saved / "export_quarantine")) == input_count - len(result)


def wgs84_parts(shape: dict, systems: dict) -> list[list[tuple]]:
    parts = (
        brute.unproject(systems[shape["wkid"]], np.array(part))
        for part in shape["parts"]
    )
    return [list(map(tuple, part.tolist())) for part in parts]


def get_feature_centres(uploads, systems, layer: str, geom_type: str) -> list[tuple]:
    """Return the ID and WGS84 centroid of each exportable feature in a layer."""
    return [
        (feature_id, *brute.compute_centroid(wgs84_parts(shape, systems)))
        for feature_id, shape in get_exportable_shapes(
            uploads, layer, geom_type
        ).items()
    ]


@of("enrich_uploaded_trade_areas")
def test_uploaded_trade_areas_aggregate_contained_points(result, uploads, systems, sql):
    points = sql(
        "SELECT lon, lat, 1 AS count, population, households FROM residents"
    ).df()
    trade_areas = {
        key: shape
        for key, shape in uploads.items()
        if (shape["layer_name"], shape["status"], shape["kind"])
        == ("trade_areas", "ok", "Polygon")
    }
    assert [row[:2] for row in to_sorted_tuples(result)] == sorted(
        (k, s["feature_id"]) for k, s in trade_areas.items()
    )
    for key, _, *totals in to_sorted_tuples(result):
        inside, edge_distance_m = brute.classify_points(
            wgs84_parts(trade_areas[key], systems), points.lon, points.lat
        )
        ambiguous = (edge_distance_m < 0.2) & (trade_areas[key]["wkid"] != 4326)
        lower, upper = (
            points[mask].sum()[2:] for mask in (inside & ~ambiguous, inside | ambiguous)
        )
        assert (lower <= totals).all() and (totals <= upper).all()


def assert_fastest_routes(routes: list[tuple], origins, destinations, sql) -> None:
    """Check (origin, rank, destination, time, length, nodes) routes against Dijkstra's algorithm."""
    edges = sql("SELECT src, dst, time_s, length_m FROM road_edges").fetchall()
    roads = brute.Roads(sql("FROM road_nodes").fetchall(), edges)
    labels_by_node = defaultdict(list)
    dest_nodes = {dest: roads.snap(lon, lat) for dest, lon, lat in destinations}
    for node, dest, time, length, _ in roads.labels(destinations, 6):
        labels_by_node[node].append((time, dest, length, node))
    assert [(*route[:5], route[5][0], route[5][-1]) for route in routes] == [
        (origin, rank, dest, time, length, node, dest_nodes[dest])
        for origin, lon, lat in sorted(origins)
        for rank, (time, dest, length, node) in enumerate(
            sorted(labels_by_node[roads.snap(lon, lat)]), 1
        )
    ]
    assert routes and all(roads.cost_of(route[5]) == route[3:5] for route in routes)


def test_jobs_accept_custom_brand_and_template_layers(spark, tiny_data_dir, tmp_path):
    conn = open_tables(tiny_data_dir)
    path = f"{tmp_path}/brand.parquet"
    brand_query = "SELECT *, business_id AS store_id, 1 AS children FROM businesses ORDER BY 1 LIMIT 3"
    conn.sql(brand_query).to_parquet(path)
    expected = conn.sql(statement("enrich_from_template")).select("aoi_id, children")
    actual = jobs()["enrich_from_template"](spark, tiny_data_dir, template_layer=path)
    assert_same_table(actual.toArrow(), expected.to_arrow_table())

    conn.read_parquet(path).create_view("stores")
    actual = jobs()["competitors_in_aoi"](spark, tiny_data_dir, brand_layer=path)
    assert_same_table(
        actual.toArrow(), conn.sql(statement("competitors_in_aoi")).to_arrow_table()
    )


@of("approx_nearest_competitors")
def test_approx_nearest_competitors_are_within_tolerance(result, tables, sql):
    tables.register("found", result)
    violations = sql("""SELECT * FROM (
            SELECT unit_id, $distance AS best,
                row_number() OVER (PARTITION BY unit_id ORDER BY best) AS n
            FROM residents a, competitors b QUALIFY n <= 6
        ) FULL JOIN (
            SELECT found.*, $distance AS measured,
                rank() OVER (PARTITION BY unit_id ORDER BY measured, comp_dest_id) AS n
            FROM found JOIN residents a USING (unit_id)
            JOIN competitors b ON business_id = comp_dest_id
        ) USING (unit_id, n)
        WHERE (dest_rank = n AND comp_distance_m = measured AND measured <= 1.1 * best + 50)
            IS NOT TRUE""")
    assert violations.fetchall() == []


@of("approx_customers_by_geography")
def test_approx_customer_counts_are_within_tolerance(result, sql):
    exact = sql(
        """SELECT area_id, layer, count(DISTINCT customer_id) FROM homes JOIN held USING (lon, lat)
        WHERE layer != 'market' AND customer_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1"""
    ).fetchall()
    assert to_sorted_tuples(result) == [
        (*area, pytest.approx(n, rel=0.05, abs=2)) for *area, n in sorted(exact)
    ]


@of("approx_distance_quantiles")
def test_approx_distance_quantiles_are_within_rank_tolerance(result, sql):
    exact = sql("""SELECT store_id, list($distance)
        FROM homes a JOIN open_stores b USING (store_id) GROUP BY 1""")
    exact = {store: np.sort(distances) for store, distances in exact.fetchall()}
    assert [row[:2] for row in to_sorted_tuples(result)] == sorted(
        (store, len(d)) for store, d in exact.items()
    )
    for store, n, *estimates in to_sorted_tuples(result):
        for quantile, estimate in zip((0.5, 0.75, 0.9), estimates):
            assert (
                estimate
                in exact[store][
                    np.abs(np.arange(1, n + 1) - quantile * n) <= 0.01 * n + 1
                ]
            )


@of("approx_wide_ring_population")
def test_approx_ring_population_is_within_radius_tolerance(result, sql):
    bounds = sql("""SELECT origin_id, list([people, workers] ORDER BY radius) FROM (
            SELECT origin_id, radius,
                coalesce(sum(population) FILTER (d <= radius), 0) AS people,
                coalesce(sum(daytime_workers) FILTER (d <= radius), 0) AS workers
            FROM (
                SELECT *, $distance AS d, unnest([19000, 21000]) AS radius
                FROM centres a, residents b
            )
            GROUP BY 1, 2) GROUP BY 1""")
    bounds = dict(bounds.fetchall())
    assert sorted(result["origin_id"].to_pylist()) == sorted(bounds)
    for origin, *estimates in to_sorted_tuples(result):
        assert all(
            low <= value <= high for value, low, high in zip(estimates, *bounds[origin])
        )


@of("train_customer_model")
def test_customer_model_beats_mean_baseline_on_held_out_origins(result, saved, sql):
    assert [row[:2] for row in to_sorted_tuples(result)] == sorted(
        sql(CUSTOMER_COUNT_SQL).fetchall()
    )
    predictions = result.to_pandas()
    assert (
        np.isfinite(predictions.predicted).all() and (predictions.predicted >= 0).all()
    )
    assert predictions.fold.value_counts(normalize=True).to_dict() == pytest.approx(
        dict.fromkeys(range(5), 0.2), abs=0.05
    )
    assert relative_error(predictions.predicted, predictions.customers) < 0.45
    summary = pq.read_table(saved / "customer_model_error").to_pandas()
    overall_mse = summary[summary.fold.isna()].mean_squared_error.item()
    assert overall_mse == pytest.approx(
        ((predictions.predicted - predictions.customers) ** 2).mean()
    )


@of("score_revised_features")
def test_revised_scores_decrease_with_nearest_store_distance(result, sql):
    expected = sql("""SELECT origin_id,
            list(distance_m ORDER BY dest_rank) FILTER (kind = 'store') AS before,
            list(distance_m ORDER BY dest_rank) FILTER (kind = 'revised') AS after
        FROM closest GROUP BY 1""")
    expected = sorted(expected.fetchall())
    assert [row[:2] for row in to_sorted_tuples(result)] == sorted(
        sql(CUSTOMER_COUNT_SQL).fetchall()
    )
    assert [row[2:4] for row in to_sorted_tuples(result)] == [
        (old[0], new[0]) for _, old, new in expected
    ]
    scores = result.sort_by("origin_id").to_pandas()
    score_delta = scores.score_after - scores.score_before
    distance_delta = scores.nearest_after_m - scores.nearest_before_m
    assert relative_error(scores.score_before, scores.customers) < 0.45
    assert (score_delta[[old == new for _, old, new in expected]] == 0).all()
    assert (
        score_delta[distance_delta < 0].mean()
        > 0
        > score_delta[distance_delta > 0].mean()
    )


@of("score_site_scenarios")
def test_origin_scores_increase_when_new_site_is_nearest(result, saved, sql):
    expected = sql(
        f"""SELECT site_id, origin_id, 1 + count(*) FILTER (distance_m <= to_site) AS n,
            to_site, total
        FROM (SELECT site_id, origin_id, $distance AS to_site FROM sites a, centres b)
        JOIN ({CUSTOMER_COUNT_SQL}) AS counted (origin_id, total) USING (origin_id)
        LEFT JOIN (FROM closest WHERE kind = 'store') USING (origin_id)
        GROUP BY ALL HAVING n <= 6"""
    )
    assert [row[:5] for row in to_sorted_tuples(result)] == sorted(expected.fetchall())
    scores = result.to_pandas()
    score_delta = scores.score_after - scores.score_before
    origins = scores.drop_duplicates("origin_id")
    assert relative_error(origins.score_before, origins.customers) < 0.45
    assert score_delta[scores.dest_rank == 1].mean() > max(
        0, score_delta[scores.dest_rank > 1].mean()
    )
    gains = (
        pq.read_table(saved / "site_gains")
        .to_pandas()
        .set_index("site_id")
        .score_change
    )
    expected_gains = score_delta.groupby(scores.site_id).sum()
    assert gains.to_dict() == pytest.approx(
        {
            site: expected_gains.get(site, 0)
            for site, _, _ in sql("FROM sites").fetchall()
        }
    )


@of("store_choice_model")
def test_choice_model_beats_rank_share_baseline(result, saved, tables):
    expected = tables.sql(statement("visits_by_store_rank")).select(
        "origin_id, dest_rank, dest_id, visits"
    )
    assert [row[:4] for row in to_sorted_tuples(result)] == sorted(expected.fetchall())
    choices = result.to_pandas()
    assert (choices.probability > 0).all()
    assert np.allclose(
        choices.groupby("origin_id").probability.sum(), 1, rtol=0, atol=1e-9
    )
    rank_share = (
        choices.groupby("dest_rank").visits.transform("sum") / choices.visits.sum()
    )
    assert choices.visits @ -np.log(choices.probability) < 0.96 * (
        choices.visits @ -np.log(rank_share)
    )
    assert len(pq.read_table(saved / "store_choice_model")) == 1


@of("fit_distance_decay")
def test_log_likelihood_gradient_is_zero_at_fitted_exponents(result, sql):
    choice_sets = sql(
        """SELECT area_id, list(options) FROM (
            SELECT any_value(lon) AS lon, any_value(lat) AS lat,
                list([ln(floor_m2), -ln(d + 200)] ORDER BY chosen DESC) AS options
            FROM (
                SELECT visit_id, a.lon, a.lat, floor_m2, $distance AS d,
                    a.store_id = b.store_id AS chosen
                FROM homes a, open_stores b WHERE floor_m2 > 0
                QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY d, b.store_id) <= 6
            ) GROUP BY visit_id HAVING bool_or(chosen)
        ) JOIN held USING (lon, lat) WHERE layer = 'State' GROUP BY 1 HAVING count(*) >= 500"""
    )
    choice_sets = {state: np.array(visits) for state, visits in choice_sets.fetchall()}
    assert [row[:2] for row in to_sorted_tuples(result)] == sorted(
        (state, len(x)) for state, x in choice_sets.items()
    )
    for state, _, *exponents in to_sorted_tuples(result):
        weights = np.exp(choice_sets[state] @ exponents)[..., None]
        expected_features = (weights * choice_sets[state]).sum(axis=1) / weights.sum(
            axis=1
        )
        assert (
            np.abs((choice_sets[state][:, 0] - expected_features).mean(axis=0)).max()
            < 1e-9
        )


@of("forecast_site_visits")
def test_site_model_beats_mean_baseline_on_held_out_stores(result, saved, sql):
    expected = sql("""SELECT 'store', store_id, count(DISTINCT visit_id)
        FROM open_stores LEFT JOIN store_visits USING (store_id) GROUP BY 2
        UNION ALL SELECT 'site', site_id, NULL FROM sites""")
    assert [row[:3] for row in to_sorted_tuples(result)] == sorted(expected.fetchall())
    predictions = result.to_pandas()
    stores = predictions[predictions.place_kind == "store"]
    assert np.isfinite(predictions.predicted_log).all()
    assert relative_error(stores.predicted_log, np.log1p(stores.visits)) < 0.8
    assert len(pq.read_table(saved / "site_forecasts")) == len(predictions) - len(
        stores
    )


@of("segment_origins")
def test_segments_are_compact_and_reproducible_from_saved_model(
    result, saved, sql, spark
):
    profiles = sql("""SELECT origin_id, avg_income, avg_age, car_share,
            children / nullif(population, 0) AS child_share FROM origin_variables""")
    assert_same_table(result.drop_columns("segment"), profiles.to_arrow_table())
    origins = result.to_pandas().set_index("origin_id")
    features = origins.drop(columns="segment").dropna()
    segment = origins.segment.dropna()
    assert segment.index.equals(features.index) and set(segment) == {1, 2, 3, 4, 5, 6}
    scaled = (features - features.mean()) / features.std()
    sq_distances = (
        (scaled.values[:, None] - scaled.groupby(segment).mean().values) ** 2
    ).sum(axis=2)
    assert (sq_distances.argmin(axis=1) + 1 == segment).mean() >= 0.98
    assert sq_distances.min(axis=1).sum() <= 0.3 * (scaled.values**2).sum()
    model = FeatureModel.load(spark, str(saved / "segment_model"))
    rescored = model.score(spark.createDataFrame(result).dropna(), "again")
    assert rescored.where("again + 1 != segment").isEmpty()
