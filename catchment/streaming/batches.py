"""Helpers for processing a stream in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from catchment.session import STREAM_DEFAULTS
from catchment.sources.sinks import write_table

_STREAM_START_LOCK = Lock()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    """Write all data available since the checkpoint in ``folder/progress``, then stop.

    The query uses a disk-backed state store unless the session configures another. A query
    copies its config at startup, so the session's config is restored once it has started.
    """
    with _STREAM_START_LOCK:
        unset_keys = [
            key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STREAM_DEFAULTS[key])
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=f"{folder}/progress"
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
    query.awaitTermination()


def process_available_batches(
    stream: DataFrame, folder: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` on each available micro-batch, numbered from 1, then stop.

    Each batch is first staged under ``folder/received``, so the stream's state is committed once
    however often the handler reads the batch. An interrupted batch is replayed with the same rows
    and number, so the handler must key its writes by batch number to be idempotent.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch={batch_id + 1}"
        write_table(batch_df, f"{folder}/received", partition)
        # Use the outer session: the stream's session disables AQE, and with it skew handling.
        handler(
            spark.read.schema(batch_df.schema).parquet(
                f"{folder}/received/{partition}"
            ),
            batch_id + 1,
        )

    run_available_now(spark, stream.writeStream.foreachBatch(process_batch), folder)
