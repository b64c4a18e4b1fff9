"""Bucketed tables, which Spark can join on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog. Each table is registered as an external
table just long enough to load it, so only the files persist and no metastore is required.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from catchment.functions.sql import quoted
from catchment.sources.files import qualify_path
from catchment.sources.sinks import SUCCESS_MARKER_OPTIONS

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Write a table to a new directory, with one file per bucket, and read it back."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, quoted(key))
        .write.bucketBy(num_buckets, key)
        .format("parquet")
    )
    return _read_via_temp_table(
        spark,
        writer.options(
            path=qualify_path(spark, path), **SUCCESS_MARKER_OPTIONS
        ).saveAsTable,
    )


def read_bucketed(
    spark: SparkSession, path: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed``. The key and bucket count must match the write."""
    schema_ddl = spark.read.parquet(path).schema.toDDL()
    escaped_path = re.sub(r"['\\]", r"\\\g<0>", qualify_path(spark, path))
    clauses = f"CLUSTERED BY ({quoted(key)}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
    return _read_via_temp_table(
        spark,
        lambda name: spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet {clauses}"
        ),
    )


def _read_via_temp_table(
    spark: SparkSession, create_table: Callable[[str], object]
) -> DataFrame:
    table_name = f"spark_catalog.default.catchment_{uuid.uuid4().hex}"
    create_table(table_name)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
