"""A table with upsert support, stored as versioned directories of plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.types import StructType

from catchment.sources.sinks import write_table
from catchment.sources.workspace import checkpoint, list_committed_tables

UPSERTS_PER_SNAPSHOT = 16


class KeyedTable:
    """A versioned, merge-on-read table with one row per key.

    Each version stores a delta of changed rows, with periodic full snapshots to limit how many
    deltas readers must merge. A version is visible only once committed, so an interrupted write
    leaves either the old table or the new one. Rewriting a version overwrites it, which makes
    replaying a streaming batch idempotent. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has never been written."""
        folders = self._folders(None)
        return _version(folders[-1]) + 1 if folders else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's latest state, or its state prior to version ``before``."""
        folders = self._folders(before)
        if not folders:
            nulls = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).where("false").select(*nulls)
        snapshot, *deltas = (
            self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")
            for name in folders
        )
        if not deltas:
            return snapshot
        changed_df = reduce(
            DataFrame.union,
            (
                df.selectExpr("*", f"{age} AS _age")
                for age, df in enumerate(reversed(deltas))
            ),
        )
        unchanged_df = snapshot.join(changed_df, self.key, "left_anti")
        if len(deltas) > 1:
            latest_row = min_by(struct(*self.schema.names), "_age").alias("_row")
            changed_df = changed_df.groupBy(*self.key).agg(latest_row).select("_row.*")
        return changed_df.drop("_age").unionByName(unchanged_df)

    def upsert(self, version: int, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` as ``version`` and return them. The rows must be unique by key."""
        rows = rows.select(*self.schema.names)
        num_prior_folders = len(self._folders(version))
        if not num_prior_folders:
            return write_table(rows, self.path, f"{version:010d}-snapshot")
        if num_prior_folders <= UPSERTS_PER_SNAPSHOT:
            return write_table(rows, self.path, f"{version:010d}-upserts")
        rows = checkpoint(rows)
        unchanged_df = self.read(before=version).join(rows, self.key, "left_anti")
        write_table(
            rows.unionByName(unchanged_df), self.path, f"{version:010d}-snapshot"
        )
        return rows

    def _folders(self, before: int | None) -> list[str]:
        """Return the directory names of the latest snapshot and its subsequent deltas."""
        folders: list[str] = []
        for name in list_committed_tables(self.spark, self.path):
            if before is None or _version(name) < before:
                folders = [name] if name.endswith("snapshot") else [*folders, name]
        return folders


def _version(folder_name: str) -> int:
    return int(folder_name.split("-")[0])
