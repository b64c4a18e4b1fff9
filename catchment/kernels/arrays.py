"""Array utilities shared by the kernels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack the given columns as the rows of a 2D array."""
    return np.stack([table[name].to_numpy() for name in columns])


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of about ``rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def rank_in_run(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    position = np.arange(len(keys[0]))
    return position - np.maximum.accumulate(position * run_starts(*keys))


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range indices and values."""
    lengths = stop - start
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return range_idx, np.arange(len(range_idx)) + (stop - np.cumsum(lengths))[range_idx]


def list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
