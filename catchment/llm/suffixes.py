"""Remove long duplicate byte substrings using sharded suffix arrays.

A *window* is a substring of the target length. Identical windows must land in the same shard, so
they are partitioned by *anchor* (minimizer): the minimum hash of the window's shorter substrings.
Adjacent windows usually share an anchor and are shuffled together as one *piece* of text. Pieces
with a unique anchor cannot match and are filtered out before the shuffle, and identical pieces
are collapsed into one row with a count. Each shard builds a suffix array over its pieces, where
adjacent suffixes with a common prefix of at least the window length are duplicates.

Pieces with a skewed anchor that would overflow a shard are split again using longer anchors. In
the limit the anchor is the whole window and its pieces are identical, which bounds shard size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.kernels.arrays import expand_ranges, run_starts
from catchment.llm.induced_sorting import permuted_lcp, suffix_array
from catchment.llm.rows import pack_row, map_batches, unpack_row
from catchment.llm.scratch import materialize, scratch_folder
from catchment.llm.words import flatten_bytes, mix_bits
from catchment.operators.joins import lookup_join
from catchment.session import broadcast_if_small, task_count

SHARD_BYTES = 1 << 21

_HASH_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# In a shard's text, 0 is the end sentinel and 1 is the separator after each piece.
_SEPARATOR, _FIRST_BYTE = 1, 2
_PIECES_SCHEMA = "key binary, start int, size int, anchor bigint, sightings bigint"
_SPANS_SCHEMA = "key binary, start int, stop int"


def drop_repeated_bytes(
    docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a duplicated substring of ``length`` bytes.

    Texts are encoded as UTF-8. Duplicates may occur within one text and may overlap, but never
    span two texts. They are detected on the original input and all occurrences are removed. Adds
    ``removed_spans`` (maximal removed ranges as half-open ``start`` and ``stop`` offsets) and
    ``kept_bytes``, which is binary because a span boundary may split a multi-byte character.

    All rows are preserved, and empty input gives empty output. Null text is treated as empty.
    ``doc_id`` may be null or non-unique, and duplicate rows count as repeated text. Other columns
    pass through unless they collide with an output column. Each text is processed whole
    regardless of length; the task that splits it needs about 20 times its size in memory.
    """
    if length < 1:
        raise ValueError(f"The length must be positive, not {length}.")
    data_expr = "binary(coalesce(text, ''))"
    # Include the id in the key so that heavily duplicated texts do not become hot keys.
    key_expr = _digest(f"concat(binary(concat_ws('', doc_id, ':')), {data_expr})")
    texts = docs.selectExpr(
        f"{key_expr} AS key", f"{data_expr} AS data", "1L AS copies"
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        spans = _find_repeated_spans(
            texts, length, max(1, 2 * length // 3), shard_bytes, scratch_dir
        )
        merged_spans = materialize(_merge_spans(spans))
    joined = pack_row(docs, f"{key_expr} AS key").join(merged_spans, "key", "left")
    docs_with_spans = joined.selectExpr(
        "row",
        "binary(coalesce(row.text, '')) AS data",
        "coalesce(runs, array()) AS runs",
    )
    remaining_segments = """zip_with(array_prepend(runs.stop, 0), array_append(runs.start, length(data)),
        (kept_from, kept_to) -> string(substr(data, kept_from + 1, kept_to - kept_from)))"""
    return unpack_row(
        docs_with_spans,
        removed_spans="runs",
        kept_bytes=f"binary(concat_ws('', {remaining_segments}))",
    )


def _digest(expr: str) -> str:
    return f"substr(unhex(sha2({expr}, 256)), 1, 16)"


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's spans. Spans cover distinct windows, so they are never nested."""
    starts = "filter(spans, (span, n) -> n = 0 OR span.start > spans[n - 1].stop).start"
    stops = "filter(spans, (span, n) -> n + 1 = size(spans) OR span.stop < spans[n + 1].start).stop"
    return (
        spans.groupBy("key")
        .agg(F.expr("sort_array(collect_set(struct(start, stop))) AS spans"))
        .selectExpr("key", f"{starts} AS start", f"{stops} AS stop")
        .selectExpr("key", "arrays_zip(start, stop) AS runs")
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, choices: int, shard_bytes: int, scratch_dir: str
) -> DataFrame:
    """Find the spans of duplicate windows, using ``choices`` candidate anchors per window."""
    spark = texts.sparkSession
    folder = f"{scratch_dir}/{choices}"
    candidates = _pieces_with_shared_anchors(texts, length, choices, folder)
    agg_exprs = (F.expr("first(anchor) AS anchor"), F.expr("first(data) AS data"))
    pieces = candidates.groupBy("key").agg(*agg_exprs, F.expr("sum(copies) AS copies"))
    pieces = materialize(
        pieces.selectExpr("*", "length(data) AS size"), f"{folder}/pieces"
    )

    bytes_per_anchor = pieces.groupBy("anchor").agg(F.expr("sum(size) AS load"))
    is_skewed = f"load > {shard_bytes // 2}" if choices > 1 else "false"
    num_skewed, unskewed_bytes = bytes_per_anchor.selectExpr(
        f"count_if({is_skewed})", f"coalesce(sum(if({is_skewed}, 0, load)), 0)"
    ).first()
    skewed_anchors = broadcast_if_small(bytes_per_anchor.where(is_skewed), num_skewed)
    unskewed_pieces = (
        pieces.join(skewed_anchors, "anchor", "left_anti") if num_skewed else pieces
    )

    num_shards = max(
        spark.sparkContext.defaultParallelism, unskewed_bytes // shard_bytes + 1
    )
    spans = (
        unskewed_pieces.selectExpr(
            "key",
            "data",
            "copies",
            f"int(pmod(xxhash64(anchor), {num_shards})) AS shard",
        )
        .repartitionById(
            max(min(num_shards, task_count(spark)), num_shards // 16), "shard"
        )
        .groupBy("shard")
        .applyInArrow(lambda shard: repeats_in_shard(shard, length), _SPANS_SCHEMA)
    )
    if num_skewed:
        skewed_pieces = pieces.join(skewed_anchors, "anchor", "left_semi").select(
            *texts.columns
        )
        spans = spans.union(
            _find_repeated_spans(
                skewed_pieces, length, max(1, choices // 8), shard_bytes, scratch_dir
            )
        )
    spans = materialize(spans, f"{folder}/spans")
    return candidates.join(spans, "key").selectExpr(
        "owner AS key", "shift + start AS start", "shift + stop AS stop"
    )


def _pieces_with_shared_anchors(
    texts: DataFrame, length: int, choices: int, folder: str
) -> DataFrame:
    """Return pieces that may contain a duplicate, with source key ``owner`` and offset ``shift``."""
    texts = texts.where(f"length(data) >= {length}")
    splits = map_batches(
        texts, partial(cut_at_anchors, length=length, choices=choices), _PIECES_SCHEMA
    )
    splits = materialize(splits, f"{folder}/cuts")
    shared_anchors = (
        splits.groupBy("anchor").agg(F.expr("sum(sightings) AS seen")).where("seen > 1")
    )
    candidate_splits = (
        lookup_join(splits, shared_anchors, ["anchor"], "left_semi")
        .groupBy("key")
        .agg(F.expr("collect_set(struct(start, size, anchor)) AS cuts"))
    )
    piece_expr = (
        "struct(c.start AS shift, c.anchor, substr(data, c.start + 1, c.size) AS data)"
    )
    pieces = texts.join(
        materialize(candidate_splits, f"{folder}/wanted"), "key"
    ).selectExpr(
        "key AS owner", "copies", f"inline(transform(cuts, c -> {piece_expr}))"
    )
    return materialize(
        pieces.selectExpr("*", f"{_digest('data')} AS key"), f"{folder}/sighted"
    )


def cut_at_anchors(texts: pa.RecordBatch, length: int, choices: int) -> pa.RecordBatch:
    """Compute the boundaries of pieces, each at most ``choices`` windows that share an anchor.

    ``sightings`` is an upper bound on the anchor's occurrences across all copies of the piece.
    """
    data, offsets = flatten_bytes(texts["data"])
    hashes, anchors = _hashes_and_anchors(data, length - choices + 1, choices)
    window_stops = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    is_boundary = np.append(run_starts(anchors), True)
    is_boundary[offsets] = is_boundary[window_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    valid_runs = np.flatnonzero(boundaries[:-1] < window_stops[text_idx])
    run_idx, part_idx = expand_ranges(
        np.zeros_like(valid_runs), -(-np.diff(boundaries)[valid_runs] // choices)
    )
    run_idx = valid_runs[run_idx]
    start = boundaries[run_idx] + part_idx * choices
    text_idx = text_idx[run_idx]
    num_windows = np.minimum(choices, boundaries[run_idx + 1] - start)

    hash_windows = sliding_window_view(hashes, 2 * choices - 1)
    anchor_counts = np.empty(len(start), np.int64)
    for batch in np.array_split(
        np.arange(len(start)), len(data) // _HASH_BATCH_SIZE + 1
    ):
        anchor_counts[batch] = np.count_nonzero(
            hash_windows[start[batch]] == anchors[start[batch], None], axis=1
        )
    return pa.record_batch(
        {
            "key": texts["key"].take(text_idx),
            "start": (start - offsets[text_idx]).astype(np.int32),
            "size": (num_windows + length - 1).astype(np.int32),
            "anchor": anchors[start].view(np.int64),
            "sightings": anchor_counts * texts["copies"].to_numpy()[text_idx],
        }
    )


def _hashes_and_anchors(
    data: np.ndarray, width: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return each ``width``-byte substring's hash and the sliding minimum of ``choices`` hashes."""
    padded = np.pad(data, (0, width + 2 * choices))
    hashes = np.zeros(len(data) + 2 * choices, np.uint64)
    anchors = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _HASH_BATCH_SIZE):
        stop = min(len(data), start + _HASH_BATCH_SIZE)
        batch = padded[start : stop + width + choices - 2].astype(np.uint64)
        batch_hashes = mix_bits(_reduce_sliding_windows(batch, width, _combine_hashes))
        hashes[start : start + len(batch_hashes)] = batch_hashes
        anchors[start:stop] = _reduce_sliding_windows(
            batch_hashes, choices, lambda a, b, _: np.minimum(a, b)
        )
    return hashes, anchors


def _combine_hashes(first: np.ndarray, second: np.ndarray, step: int) -> np.ndarray:
    first = first * np.uint64(_HASH_MULTIPLIER + 2 * step)
    return (first ^ (first >> np.uint64(29))) + second


def _reduce_sliding_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], step)
        covered = covered + step
    return values


def repeats_in_shard(pieces: pa.Table, length: int) -> pa.Table:
    """Return the byte span of each run of duplicate windows, accounting for copies of a piece."""
    data, offsets = flatten_bytes(pieces["data"].combine_chunks())
    symbols = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    text = np.append(symbols, np.uint16(0))
    prev_suffix, lcp = permuted_lcp(text, suffix_array(text))
    is_repeated = lcp >= length
    is_repeated[prev_suffix[is_repeated]] = True

    sizes = np.diff(offsets)
    piece_starts = offsets[:-1] + np.arange(len(pieces))
    has_copies = np.repeat(pieces["copies"].to_numpy() > 1, sizes + 1)
    mask_run_lengths = np.column_stack(
        [sizes - length + 1, np.full(len(sizes), length)]
    ).ravel()
    is_window = np.repeat(np.tile([True, False], len(sizes)), mask_run_lengths)
    is_duplicate_window = (is_repeated[:-1] | has_copies) & is_window
    start, stop = (
        np.flatnonzero(np.diff(is_duplicate_window, prepend=False)).reshape(-1, 2).T
    )
    piece_idx = np.searchsorted(piece_starts, start, side="right") - 1
    return pa.table(
        {
            "key": pieces["key"].take(piece_idx),
            "start": (start - piece_starts[piece_idx]).astype(np.int32),
            "stop": (stop - piece_starts[piece_idx] + length - 1).astype(np.int32),
        }
    )
