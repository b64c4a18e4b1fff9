"""Output writers. Writing a table overwrites any existing output with the same name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

GEOMETRY_COLUMNS = ("lon", "lat", "rings", "paths")
# Later runs use the _SUCCESS marker to distinguish committed tables from partial writes.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def write_table(
    table: DataFrame, folder: str, name: str, **options: object
) -> DataFrame:
    """Write a table, including any geometry, as Parquet to ``folder/name`` and read it back."""
    path = f"{folder}/{name}"
    table.write.options(**SUCCESS_MARKER_OPTIONS, **options).parquet(
        path, mode="overwrite"
    )
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_csv(table: DataFrame, folder: str, name: str) -> None:
    """Write the non-geometry columns to ``folder/name`` as CSV part files, each with a header."""
    table.drop(*GEOMETRY_COLUMNS).write.csv(
        f"{folder}/{name}",
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def append_to_log(
    spark: SparkSession, entry: Mapping[str, str], folder: str, name: str
) -> None:
    """Append one timestamped JSON record to ``folder/name``."""
    columns = (lit(value).alias(field) for field, value in entry.items())
    entry_df = spark.range(0, 1, 1, 1).select(expr("now() AS logged_at"), *columns)
    entry_df.write.json(f"{folder}/{name}", mode="append")
