"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import gc
import logging
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from catchment.functions.sql import quoted
from catchment.session import broadcast_if_small
from catchment.sources.workspace import checkpoint_observing

# Sanitised text for tasks: null becomes an empty string, and invalid UTF-8 becomes U+FFFD.
SAFE_TEXT = "coalesce(make_valid_utf8(text), '')"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_log = logging.getLogger(__name__)


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about half a million words, unless the session already sets a limit.

    The arrays built from a batch of text are about thirty times the size of the batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def release_memory() -> None:
    """Return freed memory to the OS. Reused Python workers otherwise retain it between tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


@cache
def freeze_imports() -> None:
    """Exclude a worker's loaded modules from garbage collection after each task. Runs only once."""
    gc.collect()
    gc.freeze()


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``rows``, producing one output batch for each."""
    limit_batch_size(rows.sparkSession)
    return rows.mapInArrow(lambda batches: map(func, batches), schema)


def batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in a UDF that passes it one Arrow array per input column."""
    limit_batch_size(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    # Mark as nondeterministic, or Spark inlines the call into every expression using its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{SAFE_TEXT} AS text")


def pack_row(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with working columns."""
    return rows.select(
        expr("struct(*) AS row"),
        *(expr(c) if isinstance(c, str) else c for c in columns),
    )


def unpack_row(rows: DataFrame, **result_exprs: str) -> DataFrame:
    """Undo ``pack_row`` and add result columns, replacing input columns with the same names."""
    row = col("row")
    for name, expression in result_exprs.items():
        row = row.withField(name, expr(expression))
    return rows.select(row.alias("row")).select("row.*")


def deduplicate_by_id(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Deduplicate rows by id and log how many are dropped.

    Rows with a null id are dropped. The row kept for each id is chosen deterministically.
    """
    key = quoted(id_column)
    num_rows, num_ids = rows.selectExpr("count(*)", f"count(DISTINCT {key})").first()
    non_null_df = rows.where(f"{key} IS NOT NULL")
    if num_rows == num_ids:
        return non_null_df
    _log.warning(
        "Leaving out %d rows whose %s is null or repeated.",
        num_rows - num_ids,
        id_column,
    )
    min_hash_row = expr("min_by(row, xxhash64(to_json(row))) AS row")
    return unpack_row(
        pack_row(non_null_df, f"{key} AS id").groupBy("id").agg(min_hash_row)
    )


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``excluded`` on ``doc_id``, broadcasting small id sets to avoid shuffling texts."""
    ids, metrics = checkpoint_observing(
        excluded.selectExpr("doc_id AS unwanted").distinct()
    )
    ids = broadcast_if_small(ids, metrics["rows"])
    return unpack_row(
        pack_row(docs, "doc_id").join(ids, expr("doc_id <=> unwanted"), "anti")
    )


def remove_ranges(array: str, starts: str, stops: str) -> str:
    """Build SQL that removes sorted, disjoint, half-open ranges from an array in linear time."""
    return f"""flatten(zip_with(
        array_prepend({stops}, 0), array_append({starts}, size({array})),
        (kept_from, kept_to) -> slice({array}, kept_from + 1, kept_to - kept_from)))"""
