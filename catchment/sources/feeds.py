"""Streaming reads of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from catchment.sources.sinks import write_table
from catchment.sources.tables import Tables, file_versions
from catchment.sources.workspace import list_committed_tables

MAX_FILES_PER_BATCH = 1_000


def read_feed(tables: Tables, name: str, folder: str, batches: int) -> DataFrame:
    """Stream every row of a table unchanged, targeting at least ``batches`` micro-batches.

    A directory is streamed in place, and new files are picked up in later micro-batches.
    A single file cannot be monitored, so whenever it has changed, its new rows are appended
    as part files to a staging copy under ``folder``.
    """
    df, path = tables.read(name), tables.path(name)
    files = df.inputFiles()
    options = {
        "maxFilesPerTrigger": min(max(1, len(files) // batches), MAX_FILES_PER_BATCH)
    }
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        version = f"{file_versions(tables.spark, {name: path})[name] % 2**64:016x}"
        path, options["recursiveFileLookup"] = f"{folder}/feed/{name}", True
        if version not in (
            staged_versions := list_committed_tables(tables.spark, path)
        ):
            if staged_versions:
                staged_paths = (
                    f"{path}/{staged_version}" for staged_version in staged_versions
                )
                df = df.exceptAll(
                    tables.spark.read.schema(df.schema).parquet(*staged_paths)
                )
            write_table(df.repartition(batches), path, version)
    return tables.spark.readStream.load(path, "parquet", df.schema, **options)
