"""Save the business listing and standard geographies as layers, and search them by area."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from catchment.functions.polygons import vertex_count
from catchment.functions.sql import quoted
from catchment.operators.containment import points_in_polygons
from catchment.operators.features import LEVELS, POLYGON, require_kind
from catchment.operators.intersection import find_intersecting_polygons
from catchment.plans.inputs import RetailData
from catchment.session import run_concurrently
from catchment.sources.layers import (
    LayerStore,
    filter_by_windows,
    compute_search_windows,
    write_features,
)
from catchment.sources.workspace import checkpoint, resolve_output_folder

BUSINESS, EVERY_LAYER = "Business", "all"


class SavedLayers:
    """A folder containing the 'Business' layer and one layer per geography level.

    Both tables use their standard names, so other jobs can use the folder as their data folder.
    A ``layers`` argument is a sequence of layer names, where 'all' selects every layer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._data = RetailData(spark, folder)
        self._areas = LayerStore(spark, self._data.path("geographies"), "geo_level")

    def save(self, source: RetailData, layers: Sequence[str] = (EVERY_LAYER,)) -> None:
        """Overwrite the selected layers from ``source``, leaving other layers' files untouched."""
        include_businesses, levels = _parse_layer_selection(layers)
        write_tasks = []
        if include_businesses:
            listing = source.read_as_stored("businesses").dropDuplicates(
                ["business_id"]
            )
            folder = self._data.data_dir
            write_tasks.append(
                partial(write_features, listing, folder, "businesses.parquet")
            )
        if levels != []:
            write_tasks.append(
                partial(self._areas.save, source.read_as_stored("geographies"), levels)
            )
        run_concurrently(source.spark, write_tasks)

    def read(self, layers: Sequence[str] = (EVERY_LAYER,)) -> list[DataFrame]:
        """Read the selected point and polygon layers, adding a common ``feature`` struct."""
        include_businesses, levels = _parse_layer_selection(layers)
        tables = []
        if include_businesses:
            field_exprs = f"'{BUSINESS}'", "string(business_id)", "coname", "1"
            tables.append(
                _with_feature_struct(
                    self._data.read_as_stored("businesses"), field_exprs
                )
            )
        if (areas := self._areas.read(levels)) is not None:
            field_exprs = (
                "coalesce(geo_level, '')",
                "geo_id",
                "geo_name",
                vertex_count(),
            )
            tables.append(_with_feature_struct(areas, field_exprs))
        return tables

    def search(
        self,
        polygons: DataFrame,
        name_field: str,
        layers: Sequence[str] = (EVERY_LAYER,),
    ) -> DataFrame:
        """Pair each ``market_name`` with every ``feature`` that intersects one of its polygons."""
        require_kind(polygons, POLYGON, "The area of interest")
        named_areas = polygons.selectExpr(
            f"string({quoted(name_field)}) AS market_name", "rings"
        )
        markets = checkpoint(named_areas.dropna().distinct())
        windows = compute_search_windows(markets)

        def search_layer(layer: DataFrame) -> DataFrame:
            candidates = filter_by_windows(layer, windows)
            if "rings" not in layer.columns:
                matches = points_in_polygons(
                    candidates.select("feature", "lon", "lat"), markets, "closed"
                )
                return matches.select("market_name", "feature").distinct()
            pairs = find_intersecting_polygons(
                markets, "market_name", candidates, "geo_id"
            )
            return pairs.join(candidates.select("geo_id", "feature"), "geo_id").drop(
                "geo_id"
            )

        spark = polygons.sparkSession
        results = run_concurrently(
            spark, [partial(search_layer, layer) for layer in self.read(layers)]
        )
        return reduce(DataFrame.union, results, _empty_features(spark))


def _parse_layer_selection(layers: Sequence[str]) -> tuple[bool, list[str] | None]:
    """Return whether businesses are selected, and the selected geography levels (None for all)."""
    if unknown := sorted(set(layers) - {EVERY_LAYER, BUSINESS, *LEVELS}):
        raise ValueError(
            f"Unknown layers {unknown}; choose from {BUSINESS}, {', '.join(LEVELS)}."
        )
    if EVERY_LAYER in layers:
        return True, None
    return BUSINESS in layers, [layer for layer in layers if layer != BUSINESS]


def _with_feature_struct(layer: DataFrame, field_exprs: Sequence[str]) -> DataFrame:
    field_names = ("layer_name", "feature_id", "feature_name", "vertex_count")
    fields = (F.expr(expr).alias(name) for name, expr in zip(field_names, field_exprs))
    return layer.withColumn("feature", struct(*fields))


def _empty_features(spark: SparkSession) -> DataFrame:
    empty_df = spark.range(0).selectExpr("'' AS market_name")
    return _with_feature_struct(empty_df, ("''", "''", "''", "0"))


def save_searchable_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layers: Sequence[str] = (EVERY_LAYER,),
) -> DataFrame:
    """Save or overwrite the selected business and geography layers for spatial search.

    Files of unselected layers are left untouched. Returns the feature and vertex counts of each
    layer written.
    """
    saved_layers = SavedLayers(spark, resolve_output_folder(spark, out_dir))
    saved_layers.save(RetailData(spark, data_dir), layers)
    tables = (
        df.select("feature.*")
        for df in [_empty_features(spark), *saved_layers.read(layers)]
    )
    return (
        reduce(DataFrame.union, tables)
        .groupBy("layer_name")
        .agg(F.expr("count(*) AS features"), F.expr("sum(vertex_count) AS vertices"))
    )


def search_saved_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layers: Sequence[str] = (EVERY_LAYER,),
    layers_dir: str = "",
    aoi_layer: str = "",
    name_field: str = "market_name",
) -> DataFrame:
    """Search saved layers for the businesses and standard geographies intersecting each market.

    Layers are read from the output of ``save_searchable_layers`` in ``layers_dir``; if it is not
    set, they are saved first. A market consists of all area-of-interest polygons with the same
    ``name_field`` value. Features are not clipped, and only data near the markets is scanned.
    """
    data = RetailData(spark, data_dir)
    polygons = data.aoi_polygons(aoi_layer)
    require_kind(polygons, POLYGON, "The area of interest")
    saved_layers = SavedLayers(
        spark, layers_dir or resolve_output_folder(spark, out_dir)
    )
    if not layers_dir:
        saved_layers.save(data, layers)
    return saved_layers.search(polygons, name_field, layers).select(
        "market_name", "feature.*"
    )
