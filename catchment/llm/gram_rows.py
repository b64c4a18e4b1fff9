"""Row format for language model tables: named array columns with a few hundred n-grams per row.

Each row belongs to one ``shard`` and one ``part``, such as ``counts_3``. Its arrays are parallel,
so ``inline(arrays_zip(...))`` gives one row per n-gram. ``before_1`` is the id of the word just
before ``word``, ``before_2`` is the id of the word before that, and so on. Columns that a part does
not use are null. Within a task, a part's *records* are an int64 matrix with one row per column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StructType

from catchment.kernels.arrays import rebatch, expand_ranges, run_starts
from catchment.llm.rows import limit_batch_size

# Large enough to make per-row overhead negligible, and small enough for a batch of Parquet rows.
GRAMS_PER_ROW = 256
_ROWS_PER_BATCH = 4_096

_NON_CONTEXT_COLUMNS = {
    "counts": ["word", "count"],
    "contexts": ["divisor", "log_weight"],
    "partial_counts": ["word", "count"],
    "partial_contexts": ["count", "taken", "lower"],
    "sightings": ["word"],
    "tokens": ["word", "doc_id"],
}
_NUMERIC_COLUMNS = [
    "count",
    "grams",
    "divisor",
    "log_weight",
    "taken",
    "lower",
    "doc_id",
]

RecordStream = Iterator[tuple[str, np.ndarray]]


def context_columns(order: int) -> list[str]:
    return [f"before_{lag}" for lag in range(1, order)]


def part_columns(part: str) -> list[str]:
    if part == "scores":
        return ["doc_id", "log_weight"]
    kind, order = part.rsplit("_", 1)
    if kind == "frequencies":
        return ["count", "grams"]
    return [*context_columns(int(order)), *_NON_CONTEXT_COLUMNS[kind]]


def explode_records(rows: DataFrame, part: str) -> DataFrame:
    """Explode a part into one row per record, keeping the ``shard`` column."""
    zipped = arrays_zip(*part_columns(part))
    return rows.where(col("part") == part).select("shard", inline(zipped))


@dataclass(frozen=True)
class GramRows:
    """Builds packed rows for an n-gram model of a given ``order``, with word ids of ``id_type``."""

    order: int
    id_type: pa.DataType

    @property
    def _arrays(self) -> list[pa.Field]:
        word_types = dict.fromkeys([*context_columns(self.order), "word"], self.id_type)
        types = word_types | dict.fromkeys(_NUMERIC_COLUMNS, pa.int64())
        return [
            pa.field(name, pa.list_(element_type))
            for name, element_type in types.items()
        ]

    @property
    def schema(self) -> StructType:
        schema = StructType()
        for field in self._arrays:
            element_type = from_arrow_type(field.type.value_type)
            schema.add(field.name, ArrayType(element_type, containsNull=False))
        return schema.add("shard", "long").add("part", "string")

    def of(
        self, part: str, shard: np.ndarray | int, records: np.ndarray
    ) -> pa.RecordBatch:
        """Pack records into rows, preserving their order within each shard.

        ``shard`` is either a single shard id or an array with one id per record.
        """
        if np.ndim(shard):
            sort_indices = np.argsort(
                shard.astype(np.min_scalar_type(shard.max(initial=0))), stable=True
            )
            shard = shard[sort_indices]
            records = records.take(sort_indices, axis=1)
        shard = np.broadcast_to(shard, records.shape[1])
        run_offsets = np.append(np.flatnonzero(run_starts(shard)), len(shard))
        rows_per_run = -(-np.diff(run_offsets) // GRAMS_PER_ROW)
        run_indices, row_indices = expand_ranges(
            np.zeros_like(rows_per_run), rows_per_run
        )
        row_starts = run_offsets[run_indices] + row_indices * GRAMS_PER_ROW
        offsets = pa.array(np.append(row_starts, len(shard)), pa.int32())
        columns = {
            field.name: pa.nulls(len(row_starts), field.type) for field in self._arrays
        }
        for name, values in zip(part_columns(part), records, strict=True):
            values = pa.array(values, columns[name].type.value_type)
            columns[name] = pa.ListArray.from_arrays(offsets, values)
        keys = {"shard": shard[row_starts], "part": pa.repeat(part, len(row_starts))}
        return pa.record_batch(columns | keys)


def per_shard(
    rows: DataFrame,
    func: Callable[[int, RecordStream], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    partitioning: tuple[int, Column] | None = None,
) -> DataFrame:
    """Apply ``func`` to each shard, or each ``lane`` of a shard, with records sorted by part.

    Records are streamed at most about a million at a time, so a shard need not fit in memory.
    Shards are hash-partitioned unless ``partitioning`` gives a partition count and a column with
    each row's partition id.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (shard, _), shard_slices in groupby(
            _split_batches(batches), itemgetter(0, 1)
        ):
            yield from func(shard, _read_records(shard_slices))

    limit_batch_size(rows.sparkSession)
    with_lane = rows if "lane" in rows.columns else rows.withColumn("lane", lit(0))
    partitioned = (
        with_lane.repartitionById(*partitioning)
        if partitioning
        else with_lane.repartition("shard", "lane")
    )
    return partitioned.sortWithinPartitions("shard", "lane", "part").mapInArrow(
        process_partition, schema
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, str, pa.RecordBatch]]:
    """Split batches wherever the shard, lane or part changes."""
    for batch in batches:
        shard = batch["shard"].to_numpy()
        lane = batch["lane"].to_numpy()
        part = batch["part"]
        part_codes = part.dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(run_starts(shard, lane, part_codes))
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield int(shard[start]), int(lane[start]), part[start].as_py(), batch[
                start:stop
            ]


def _read_records(slices: Iterator[tuple]) -> RecordStream:
    for part, part_slices in groupby(slices, itemgetter(2)):
        for table in rebatch(
            (batch.select(part_columns(part)) for *_, batch in part_slices),
            _ROWS_PER_BATCH,
        ):
            fields = [column.chunk(0).flatten().to_numpy() for column in table.columns]
            yield part, np.stack(fields, dtype=np.int64)
