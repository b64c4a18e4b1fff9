"""Remove duplicate passages using seed-and-extend matching.

Winnowing assigns each window of words an anchor: the short n-gram with the minimum hash.
Identical windows have the same anchor at the same offset, so joining documents on anchors finds
every duplicate. Each occurrence of a shared anchor (a seed) is extended word by word in both
directions against the first seed in its group, so the number of comparisons is linear in the
group size. Unresolved windows, which may still match another seed, are compared by window hash.
Overlapping matches are then merged into maximal repeats.

Words and windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from catchment.functions.sql import compute_once
from catchment.kernels.arrays import expand_ranges, matrix, run_starts
from catchment.llm.rows import (
    pack_row,
    select_id_and_text,
    map_batches,
    deduplicate_by_id,
    unpack_row,
    remove_ranges,
)
from catchment.llm.scratch import materialize, scratch_folder
from catchment.llm.words import (
    WHITESPACE_CHARS,
    to_binary_array,
    flatten_bytes,
    hash_words,
    lengths_to_offsets,
    lengths_to_segment_ids,
    rolling_hashes,
    split_words,
)
from catchment.operators.joins import lookup_join

# A seed represents ``windows`` consecutive windows with the same anchor, beginning at word index
# ``start`` of the document. ``lead`` is the anchor's offset from ``start``, in words.
_SEED_SCHEMA = "anchor bigint, doc_id bigint, start int, windows int, lead int"
_SEED_FIELDS = ("anchor", "doc_id", "start", "windows", "lead")
# Seeds that share an anchor are salted into comparison groups of roughly this size.
_GROUP_SEEDS = 256


def drop_repeats(
    docs: DataFrame, window: int = 35, anchor_words: int = 12
) -> DataFrame:
    """Remove from ``text`` every word covered by a duplicated sequence of ``window`` words.

    Duplicates are detected on the original input and all occurrences are removed, including those
    within one document. Words are split on ASCII whitespace and removed with their trailing
    whitespace. Adds or overwrites ``n_words`` (before removal), ``n_removed`` and ``repeats``
    (half-open ranges of word indices).

    Null and short texts are unchanged, and empty input gives empty output. Rows with a null id
    are dropped and the rest are deduplicated by id, so a duplicate row does not count as repeated
    text. Each text is processed whole regardless of length, and needs about 30 times its size in
    task memory.
    """
    docs = deduplicate_by_id(docs)
    ranges = expr("sort_array(collect_list(struct(start, stop))) AS repeats")
    repeats = (
        find_maximal_repeats(docs, window, anchor_words).groupBy("doc_id").agg(ranges)
    )
    spaced_words = (
        f"regexp_extract_all(text, r'[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*', 0)"
    )
    remaining_words = remove_ranges("words", "repeats.start", "repeats.stop")
    return unpack_row(
        pack_row(docs, "doc_id", "text")
        .join(repeats, "doc_id", "left")
        .selectExpr("*", compute_once(words=spaced_words)),
        text=f"if(repeats IS NULL, text, array_join({remaining_words}, ''))",
        n_words="bigint(coalesce(array_size(words), 0))",
        n_removed="coalesce(aggregate(repeats, 0L, (n, cut) -> n + cut.stop - cut.start), 0)",
        repeats="coalesce(repeats, array())",
    )


def find_maximal_repeats(docs: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` for each maximal word range of duplicate windows.

    Ids must be unique. ``anchor_words`` only affects performance: short anchors produce more
    chance matches, while long anchors produce more seeds.
    """
    if window < 1 or anchor_words < 1:
        raise ValueError("Windows and anchors have one word at least.")
    finder = _RepeatFinder(window, min(anchor_words, window))
    texts = select_id_and_text(docs)
    with scratch_folder(docs.sparkSession) as folder:
        anchors = materialize(
            map_batches(texts, finder.winnow, _SEED_SCHEMA), f"{folder}/anchors"
        )
        seeds = _keep_duplicate_keys(anchors, "anchor").groupBy("doc_id")
        seeds = seeds.agg(collect_list(struct(*_SEED_FIELDS, "copies")).alias("seeds"))
        seeds = materialize(seeds, f"{folder}/seeds")
        seeds_with_words = map_batches(
            texts.join(seeds, "doc_id"),
            finder.add_words,
            f"{_SEED_SCHEMA}, copies bigint, words binary",
        )
        salt = expr(f"pmod(xxhash64(doc_id, start), copies div {_GROUP_SEEDS} + 1)")
        groups = seeds_with_words.repartition("anchor", salt).sortWithinPartitions(
            *_SEED_FIELDS[:3]
        )
        matches = map_batches(
            groups, finder.extend, "doc_id long, start int, stop int, doubt long"
        )
        matches = materialize(matches, f"{folder}/matches")
        hash_matches = _keep_duplicate_keys(
            matches.where("doubt IS NOT NULL"), "doubt"
        ).select(matches.columns)
        return materialize(
            _merge_ranges(matches.where("doubt IS NULL").union(hash_matches))
        )


def _keep_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return rows whose key occurs more than once, with the key's count in ``copies``."""
    counts = rows.groupBy(key).agg(expr("count(*) AS copies")).where("copies > 1")
    return lookup_join(rows, counts, [key], "inner")


def _merge_ranges(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each document."""
    window_spec = "PARTITION BY doc_id ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        matches.selectExpr("doc_id", "start", "stop", f"start > {prev_max_stop} AS gap")
        .selectExpr("*", f"count_if(gap) OVER ({window_spec}) AS chain")
        .groupBy("doc_id", "chain")
        .agg(expr("min(start) AS start"), expr("max(stop) AS stop"))
        .drop("chain")
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text."""
    words, lengths = split_words(texts)
    return hash_words(words), lengths_to_offsets(lengths)


def _match_length(
    hashes: np.ndarray, a: np.ndarray, b: np.ndarray, step: int, room: np.ndarray
):
    """Count consecutive matching words from ``a`` and ``b`` in direction ``step``, up to ``room``."""
    lengths = np.zeros(len(a), np.int64)
    active = np.flatnonzero(room > 0)
    while len(active):
        shift = step * lengths[active]
        active = active[hashes[a[active] + shift] == hashes[b[active] + shift]]
        lengths[active] += 1
        active = active[lengths[active] < room[active]]
    return lengths


@dataclass(frozen=True)
class _RepeatFinder:
    """Per-batch seed-and-extend steps that run on the executors."""

    window: int
    anchor_words: int

    def winnow(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Compute seeds for a batch of documents. Ties in a window go to the leftmost anchor."""
        word_hashes, offsets = _hash_words(docs["text"])
        ngram_hashes = rolling_hashes(word_hashes, self.anchor_words)
        # Pack each n-gram's position into the low 32 bits so the sliding minimum preserves it.
        minima = ngram_hashes >> np.uint64(32) << np.uint64(32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        covered = 1
        ngrams_per_window = self.window - self.anchor_words + 1
        while step := min(covered, ngrams_per_window - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step

        window_stops = np.maximum(offsets[:-1], offsets[1:] - self.window + 1)
        doc_idx, start = expand_ranges(offsets[:-1], window_stops)
        anchor_pos = minima[start].astype(np.uint32)
        seed_starts = np.flatnonzero(run_starts(anchor_pos))
        return pa.record_batch(
            {
                "anchor": ngram_hashes[anchor_pos[seed_starts]].view(np.int64),
                "doc_id": docs["doc_id"].take(doc_idx[seed_starts]),
                "start": (start[seed_starts] - offsets[doc_idx[seed_starts]]).astype(
                    np.int32
                ),
                "windows": np.diff(seed_starts, append=len(anchor_pos)).astype(
                    np.int32
                ),
                "lead": (anchor_pos[seed_starts] - start[seed_starts]).astype(np.int32),
            }
        )

    def add_words(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Attach the word hashes of each seed's windows; extension never needs to go further."""
        word_hashes, offsets = _hash_words(docs["text"])
        seeds = pa.RecordBatch.from_struct_array(docs["seeds"].flatten())
        start, windows = matrix(seeds, ("start", "windows"))
        start = (
            start
            + offsets[lengths_to_segment_ids(docs["seeds"].value_lengths().to_numpy())]
        )
        lengths = windows + self.window - 1
        _, positions = expand_ranges(start, start + lengths)
        return seeds.append_column(
            "words",
            to_binary_array(word_hashes[positions], lengths_to_offsets(lengths)),
        )

    def extend(self, seeds: pa.RecordBatch) -> pa.RecordBatch:
        """Extend anchor-sorted seeds against the first seed in each group and return word ranges.

        Each range is either a confirmed repeat or an unresolved window with its hash in ``doubt``.
        """
        anchor, doc_ids, start, windows, lead, copies = matrix(
            seeds, (*_SEED_FIELDS, "copies")
        )
        data, offsets = flatten_bytes(seeds["words"])
        word_hashes = data.view(np.uint64)
        offsets = offsets // 8
        is_head = run_starts(anchor)
        group_ids = np.cumsum(is_head) - 1
        head_idx = np.flatnonzero(is_head)[group_ids]
        group_sizes = np.bincount(group_ids)[group_ids]

        pos = offsets[:-1] + lead
        max_right = np.diff(offsets) - lead
        left = _match_length(
            word_hashes,
            pos - 1,
            pos[head_idx] - 1,
            -1,
            np.minimum(lead, lead[head_idx]) * ~is_head,
        )
        right = _match_length(
            word_hashes,
            pos,
            pos[head_idx],
            1,
            np.minimum(max_right, max_right[head_idx]) * ~is_head,
        )
        match_idx = np.flatnonzero(left + right >= self.window)
        # Every match against a group's head contains its anchor, so their union is a single range.
        np.maximum.at(left, head_idx[match_idx], left[match_idx])
        np.maximum.at(right, head_idx[match_idx], right[match_idx])
        confirmed_idx = np.flatnonzero(left + right >= self.window)

        # A head compared with every occurrence of its anchor is fully resolved. If the anchor is
        # split across groups, the head emits window hashes on behalf of the seeds it matched.
        is_unresolved = np.where(is_head, group_sizes < copies, copies > 2)
        seed_idx, shift = expand_ranges(np.zeros_like(windows), windows * is_unresolved)
        is_matched = (lead - left)[seed_idx] <= shift
        is_matched &= shift + self.window <= (lead + right)[seed_idx]
        seed_idx, shift = (
            values[is_head[seed_idx] | ~is_matched] for values in (seed_idx, shift)
        )
        window_hashes = rolling_hashes(word_hashes, self.window)[
            offsets[seed_idx] + shift
        ].view(np.int64)

        starts = np.append(
            (start + lead - left)[confirmed_idx], start[seed_idx] + shift
        )
        lengths = np.append(
            (left + right)[confirmed_idx], np.full(len(seed_idx), self.window)
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids[np.append(confirmed_idx, seed_idx)],
                "start": starts.astype(np.int32),
                "stop": (starts + lengths).astype(np.int32),
                "doubt": pa.concat_arrays(
                    [pa.nulls(len(confirmed_idx), pa.int64()), pa.array(window_hashes)]
                ),
            }
        )
