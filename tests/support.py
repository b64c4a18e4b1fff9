"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catchment.functions.polygons import RINGS_TYPE
from catchment.sources.tables import SCHEMAS

POINT_SCHEMA = "id bigint, lon double, lat double"
POLYGON_SCHEMA = f"area bigint, rings {RINGS_TYPE}"


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def add_row_ids(rows) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def box(west, south, east, north) -> list[tuple]:
    """Return the bounding box as a closed, clockwise ring."""
    return [(west, south), (west, north), (east, north), (east, south), (west, south)]


def vertices(rings) -> list[list[tuple]]:
    return [[(vertex["lon"], vertex["lat"]) for vertex in ring] for ring in rings or []]


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert actual_row == expected_row or actual_row == {
            name: (
                pytest.approx(value, rel=1e-9, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for name, value in expected_row.items()
        }
