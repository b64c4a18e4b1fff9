"""The input tables and their schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, expr, lit
from pyspark.sql.types import StructType

from catchment.functions.polygons import RINGS_TYPE

SCHEMAS = {
    "geographies": f"geo_id string, geo_level string, geo_name string, rings {RINGS_TYPE}",
    "market_areas": f"aoi_id bigint, market_name string, rings {RINGS_TYPE}",
    "variable_catalog": (
        "variable_name string, summary_rule string, weight_variable string, caption string"
    ),
    "businesses": (
        "business_id bigint, coname string, naics string, sic string, floor_m2 int,"
        " lon double, lat double, notes string"
    ),
    "stores": (
        "store_id bigint, coname string, naics string, sic string, floor_m2 int,"
        " lon double, lat double"
    ),
    "block_points": (
        "unit_id bigint, lon double, lat double, population bigint, households bigint,"
        " children bigint, daytime_workers bigint, grocery_spend bigint, avg_income double,"
        " avg_age double, car_share double"
    ),
    "store_changes": (
        "change_id bigint, store_id bigint, change_kind string, lon double, lat double,"
        " changed_at timestamp, received_at timestamp"
    ),
    "competitor_changes": (
        "change_id bigint, business_id bigint, change_kind string, coname string, naics string,"
        " sic string, lon double, lat double, changed_at timestamp, received_at timestamp"
    ),
    "store_visits": (
        "visit_id bigint, customer_id bigint, store_id bigint, home_lon double, home_lat double,"
        " spend_cents bigint, visited_at timestamp, received_at timestamp"
    ),
    "road_nodes": "node_id bigint, lon double, lat double",
    "road_edges": (
        "edge_id bigint, src bigint, dst bigint, time_s bigint, length_m bigint, road_class string"
    ),
    "uploaded_features": (
        "objectid bigint, layer_name string, feature_id string, feature_name string,"
        " shape_json string"
    ),
    "coordinate_systems": (
        "wkid bigint, projection string, semi_major_m double, inverse_flattening double,"
        " lon_0 double, lat_0 double, lat_1 double, lat_2 double, scale_factor double,"
        " false_east_m double, false_north_m double, unit_m double,"
        " datum_shifts array<struct<dx: double, dy: double, dz: double>>"
    ),
}


class Tables:
    """Reads the Parquet tables in ``data_dir``, each a ``<table>.parquet`` file or directory."""

    schemas: Mapping[str, str] = SCHEMAS

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._stored: dict[str, StructType] = {}
        self._versions: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema.

        Raises ``ValueError`` for missing columns instead of reading them as null.
        """
        df = self.spark.read.schema(self.schemas[name]).parquet(self.path(name))
        stored_cols = {column.lower() for column in self._stored_schema(name).names}
        if missing_cols := [
            column for column in df.columns if column not in stored_cols
        ]:
            raise ValueError(
                f"The table {name} has no column {', '.join(missing_cols)}."
            )
        return df

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, for jobs that derive variables from its columns."""
        return self.spark.read.schema(self._stored_schema(name)).parquet(
            self.path(name)
        )

    def _stored_schema(self, name: str) -> StructType:
        if name not in self._stored:
            self._stored[name] = self.spark.read.parquet(self.path(name)).schema
        return self._stored[name]

    def spread(self, name: str, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` if the table's files are too few and too small to use all cores."""
        df = self.read(name)
        cores = self.spark.sparkContext.defaultParallelism
        needs_repartition = (
            len(df.inputFiles()) < cores and df.rdd.getNumPartitions() <= cores
        )
        return rows.repartition(cores) if needs_repartition else rows

    def versions(self, *names: str) -> dict[str, int]:
        """Return the version of each table, cached on first access."""
        if uncached := {
            name: self.path(name) for name in names if name not in self._versions
        }:
            self._versions |= file_versions(self.spark, uncached)
        return {name: self._versions[name] for name in names}


def file_versions(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, int]:
    """Fingerprint each named path from its files' paths, sizes and modification times."""
    file_hash = expr("xxhash64(path, length, modificationTime) AS mark")
    listings = (
        spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
            lit(name).alias("name"), file_hash
        )
        for name, path in paths.items()
    )
    fingerprints = (
        reduce(DataFrame.union, listings).groupBy("name").agg(bit_xor("mark"))
    )
    return dict.fromkeys(paths, 0) | dict(fingerprints.collect())
