"""Accessors for the jobs' input datasets: origins, markets, competitors, sites and homes."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from catchment.functions.polygons import has_rings, orient_rings
from catchment.functions.sphere import located
from catchment.functions.sql import compute_once
from catchment.operators.businesses import filter_by_code, find_competitors
from catchment.operators.containment import PolygonIndex, build_aoi_index
from catchment.operators.enrich import Variable, get_catalog_variables, summarise
from catchment.operators.features import (
    POLYGON,
    compute_centroids,
    require_kind,
    filter_by_geo_level,
)
from catchment.operators.routing import RoadNetwork
from catchment.operators.shapes import parse_shapes, to_validated_polygons
from catchment.session import run_concurrently
from catchment.sources.layers import filter_by_windows, compute_search_windows
from catchment.sources.tables import Tables, file_versions
from catchment.sources.workspace import resolve_output_folder

ORIGIN_LEVEL = "Block Group"
# NAICS codes for grocery stores and for retail space available to lease.
GROCERY_NAICS = "44511001"
SPACE_TO_LET_NAICS = "53112908"


class RetailData(Tables):
    """Retail input tables. A ``columns`` argument selects extra columns besides ID and location."""

    def areas(self, level: str, id_col: str) -> DataFrame:
        areas = filter_by_geo_level(self.read("geographies"), level)
        return areas.selectExpr(f"geo_id AS {id_col}", "rings")

    def level_version(self, level: str = ORIGIN_LEVEL) -> tuple:
        return self.versions("geographies"), level

    def area_index(
        self, level: str = ORIGIN_LEVEL, id_col: str = "origin_id"
    ) -> PolygonIndex:
        """Return the spatial index of a geography level, built once per table version."""
        return PolygonIndex(self.areas(level, id_col), self.level_version(level))

    def layer(self, name: str, *required_cols: str) -> DataFrame:
        """Read a user layer by table name or Parquet path and validate its required columns."""
        df = self.spark.read.parquet(name) if "/" in name else self.read_as_stored(name)
        if missing := [column for column in required_cols if column not in df.columns]:
            raise ValueError(f"The layer {name} has no column {', '.join(missing)}.")
        return df

    def origins(self, level: str = ORIGIN_LEVEL) -> DataFrame:
        """Return the areas that customers come from, including those without rings."""
        return self.areas(level, "origin_id")

    def origin_centres(self) -> DataFrame:
        """Return the centroids of the origins that have rings."""
        return compute_centroids(self.origins().where(has_rings()), "origin_id")

    def enriched_centres(self, *variables: Variable) -> DataFrame:
        """Return origin centroids with standard variables aggregated over each origin's points."""
        origin_residents = self.area_index().join(self.residents(), "half_open")
        return summarise(
            origin_residents, ["origin_id"], variables, groups=self.origin_centres()
        )

    def uploads(self, layer: str | None = None) -> DataFrame:
        """Return the uploaded features, optionally filtered to one layer."""
        uploads = self.read("uploaded_features")
        return uploads if layer is None else uploads.where(col("layer_name") == layer)

    def aoi_polygons(self, layer: str = "") -> DataFrame:
        """Read the AOI from a Parquet path or uploaded layer, defaulting to all market areas."""
        if not layer:
            return self.read_as_stored("market_areas")
        if "/" in layer:
            polygons = self.layer(layer)
            require_kind(polygons, POLYGON, "The area of interest")
            return polygons.selectExpr(
                "* EXCEPT (rings)", compute_once(rings=orient_rings())
            )
        shapes = parse_shapes(self.uploads(layer))
        crs_df = self.read("coordinate_systems")
        return to_validated_polygons(shapes, crs_df, "The area of interest")

    def aoi_version(self, layer: str = "") -> tuple:
        if "/" in layer:
            return file_versions(self.spark, {"saved": layer}), layer
        sources = (
            ("uploaded_features", "coordinate_systems") if layer else ("market_areas",)
        )
        return self.versions(*sources), layer

    def aoi(self, layer: str = "") -> PolygonIndex:
        tasks = [partial(self.aoi_polygons, layer), partial(self.aoi_version, layer)]
        return build_aoi_index(*run_concurrently(self.spark, tasks))

    def around_aoi(
        self, name: str, layers_dir: str = "", aoi_layer: str = ""
    ) -> DataFrame:
        """Read businesses or geographies for a query limited to the area of interest.

        If ``layers_dir`` points to the output of ``save_searchable_layers``, the scan skips most
        data outside that area. Otherwise the full table is returned.
        """
        if not layers_dir:
            return self.read(name)
        saved = RetailData(self.spark, layers_dir)
        windows = compute_search_windows(self.aoi_polygons(aoi_layer))
        return filter_by_windows(saved.read_as_stored(name), windows).select(
            saved.read(name).columns
        )

    def markets(self) -> DataFrame:
        """Return the distinct polygons of each named market."""
        named_markets = self.read("market_areas").where("market_name IS NOT NULL")
        return named_markets.select("market_name", "rings").distinct()

    def residents(self) -> DataFrame:
        """Return geocoded block points with the standard variables."""
        return self.read("block_points").where(located())

    @cached_property
    def demographics(self) -> DataFrame:
        """Geocoded block points with all stored variables."""
        return self.read_as_stored("block_points").where(located())

    @cached_property
    def variables(self) -> list[Variable]:
        """The catalog's variables, in the order of the demographic columns."""
        return get_catalog_variables(
            self.read("variable_catalog"), self.demographics.columns
        )

    def stores(self, *columns: str) -> DataFrame:
        """Return the brand's geocoded stores."""
        return (
            self.read("stores")
            .where(located())
            .select("store_id", "lon", "lat", *columns)
        )

    def businesses(self, *columns: str) -> DataFrame:
        """Return geocoded businesses, deduplicated."""
        return self._each_once(self.read("businesses"), columns)

    @cached_property
    def competitor_listing(self) -> DataFrame:
        """Business listing rows for the brand's competitors, including duplicates."""
        return find_competitors(self.read("businesses"), self.read("stores"))

    def competitors(self, *columns: str) -> DataFrame:
        """Return geocoded competitors, deduplicated."""
        return self._each_once(self.competitor_listing, columns)

    def sites(self) -> DataFrame:
        """Return candidate sites for a new store: geocoded retail space available to lease."""
        for_lease = filter_by_code(self.read("businesses"), "NAICS", SPACE_TO_LET_NAICS)
        return self._each_once(for_lease, ()).withColumnRenamed(
            "business_id", "site_id"
        )

    def visits(self, *columns: str) -> DataFrame:
        """Return deduplicated visits that have a geocoded home, given as ``lon`` and ``lat``."""
        return self.homes("visit_id", *columns).distinct()

    def homes(self, *columns: str) -> DataFrame:
        """Return the home coordinates of every geocoded visit row, including duplicates."""
        visits = self.read("store_visits").where(located("home_lon", "home_lat"))
        return visits.selectExpr("home_lon AS lon", "home_lat AS lat", *columns)

    def network(self, network_dir: str = "") -> RoadNetwork:
        """Read the network saved by ``load_road_network``, or the raw tables if no folder is given.

        In both cases the network is tiled once per version of its files and reused by all routing
        jobs.
        """
        if network_dir:
            paths = {
                name: f"{network_dir}/network_{name}" for name in ("nodes", "edges")
            }
            read_tasks = [
                partial(self.spark.read.parquet, path) for path in paths.values()
            ]
        else:
            paths = {name: self.path(name) for name in ("road_nodes", "road_edges")}
            read_tasks = [partial(self.read, name) for name in paths]
        nodes, edges, version = run_concurrently(
            self.spark, [*read_tasks, partial(file_versions, self.spark, paths)]
        )
        folder = resolve_output_folder(self.spark, network_dir, lasting_name="roads")
        return RoadNetwork(nodes, edges, folder, version)

    @staticmethod
    def _each_once(listing: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return (
            listing.where(located())
            .select("business_id", "lon", "lat", *columns)
            .distinct()
        )
