"""Katz backoff estimation and scoring, computed one shard at a time.

An n-gram is a record of word ids: its context from the nearest word backwards, followed by the
predicted word. Records are sharded by that nearest context word, which co-locates an n-gram with
its context and the lower orders it backs off to. To handle skew, a word too frequent for one
shard is *split* over a grid of shards, keyed by the previous and next words. Its bigrams and
contexts then span a row or column of the grid, so their partial sums are aggregated separately
and replicated to every shard in that row or column.

The ``counts_n`` part holds n-grams with their counts. ``contexts_n`` holds their contexts with the
count denominator and the log10 backoff weight. ``frequencies_n`` holds each shard's counts of
counts. ``sightings_n`` holds raw n-gram occurrences that have not been aggregated yet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from catchment.kernels.arrays import expand_ranges, matrix, run_starts
from catchment.llm.gram_rows import RecordStream, GramRows
from catchment.llm.vocabulary import Block, WordCounts
from catchment.llm.words import lengths_to_offsets

# Fixed-point scales. Summing fractions as integers makes results independent of summation order.
LOG_UNITS = 2**28
COUNT_UNITS = 2**30
PROBABILITY_UNITS = 2**60
# Shards are saved in directories by id modulo this value, so a job can read a subset at a time.
SHARD_GROUPS = 4
# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def good_turing_discounts(
    frequencies: Mapping[int, int], reliable_above: int
) -> list[int]:
    """Return the Katz discount to subtract from the counts 0, 1, 2 and so on, in ``COUNT_UNITS``.

    ``frequencies`` maps each count to the number of n-grams with that count. The last entry covers
    all reliable counts and is 0. The discount is also 0 where the data is too sparse to give a
    ratio between 0 and 1.
    """
    mass = [count * frequencies.get(count, 0) for count in range(reliable_above + 2)]
    discounts = [0] * len(mass)
    if mass[-1] < mass[1]:
        correction = mass[-1] / mass[1]
        for count in filter(mass.__getitem__, range(1, reliable_above + 1)):
            ratio = (mass[count + 1] / mass[count] - correction) / (1 - correction)
            if 0 < ratio < 1:
                discounts[count] = math.floor(count * (1 - ratio) * COUNT_UNITS)
    return discounts


def ngrams(block: Block, order: int) -> np.ndarray:
    """Return each token's n-gram, padding the context at the start of a text with the end token."""
    grams = np.empty((order, len(block.tokens)), np.int64)
    starts = lengths_to_offsets(block.lengths)[:-1]
    grams[-1] = block.tokens
    for lag in range(order - 1):
        grams[lag, 1:] = grams[lag - 1, :-1]
        grams[lag, starts] = block.tokens[-1]
    return grams


def _shorter(grams: np.ndarray) -> np.ndarray:
    return np.delete(grams, -2, axis=0)


def _hash_records(fields: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit polynomial hash of each record. The high bits are well mixed."""
    hashes = np.zeros(len(fields[0]), np.uint64)
    for field in fields:
        hashes += field.view(np.uint64)
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sort_by_fields(records: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Stable-sort records by the fields in ``start:stop``.

    Packing the keys and the record index into one integer to sort is faster than ``argsort``.
    """
    keys = records[start:stop].view(np.uint64)
    index_bits = records.shape[1].bit_length()
    widths = [int(field.max(initial=0)).bit_length() for field in keys]
    if sum(widths) + index_bits > 64:
        if len(keys) == 1:
            return records.take(np.argsort(records[start], stable=True), axis=1)
        return _sort_by_fields(
            _sort_by_fields(records, stop - 1, stop), start, stop - 1
        )
    packed = np.zeros(records.shape[1], np.uint64)
    for field, shift in zip(keys, [*widths[1:], index_bits]):
        packed |= field
        packed <<= shift
    if (packed[1:] >= packed[:-1]).all():
        return records
    packed |= np.arange(len(packed), dtype=np.uint64)
    packed.sort()
    packed &= 2**index_bits - 1
    return records.take(packed.view(np.int64), axis=1)


def sum_by_key(records: np.ndarray, num_key_fields: int) -> np.ndarray:
    """Group records by their leading word ids and sum the other fields. Output is sorted by key."""
    keys, values = np.split(
        _sort_by_fields(records, 0, num_key_fields), [num_key_fields]
    )
    starts = np.flatnonzero(run_starts(*keys))
    return np.vstack(
        [keys.take(starts, axis=1), np.add.reduceat(values, starts, axis=1)]
    )


def _with_unit_counts(grams: np.ndarray) -> np.ndarray:
    return np.vstack([grams, np.ones_like(grams[0])])


def _streaming_sum_by_key(arrivals: RecordStream, num_key_fields: int) -> np.ndarray:
    """Apply ``sum_by_key`` incrementally, using little more memory than the result."""
    totals = []
    for part, records in arrivals:
        records = (
            _with_unit_counts(records) if part.startswith("sightings") else records
        )
        totals = [sum_by_key(np.hstack([*totals, records]), num_key_fields)]
    return totals[0]


@dataclass(frozen=True)
class ShardLayout:
    """Assigns records to shards and counts the n-grams in each shard."""

    words: WordCounts
    order: int
    shard_tokens: int

    @property
    def shards(self) -> int:
        return self.words.tokens // self.shard_tokens + 1

    @property
    def rows(self) -> GramRows:
        return GramRows(self.order, self.words.id_type)

    @property
    def split_words(self) -> int:
        return self.words.more_than(self.shard_tokens)

    def _side(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the side length of each word's shard grid."""
        sides = np.ceil(
            np.sqrt(self.words.of(np.arange(self.split_words)) / self.shard_tokens)
        )
        return np.append(sides, 1).astype(np.int64).take(word_ids, mode="clip")

    def _shard(self, fields: Sequence[np.ndarray]) -> np.ndarray:
        return ((_hash_records(fields) >> 32) * np.uint64(self.shards) >> 32).view(
            np.int64
        )

    def home(self, grams: np.ndarray) -> np.ndarray:
        """Return each n-gram's primary shard. For a split bigram, this is its first replica."""
        shard = self._shard(grams[:1])
        split_idx = np.flatnonzero(grams[0] < self.split_words)
        grams = grams.take(split_idx, axis=1)
        side = self._side(grams[0])
        prev_word = grams[1] if len(grams) > 2 else 0
        shard[split_idx] = self._shard(
            [prev_word % side * side + grams[-1] % side, grams[0]]
        )
        return shard

    def send_partial(
        self, part: str, records: np.ndarray, num_key_fields: int
    ) -> pa.RecordBatch:
        return self.rows.of(
            f"partial_{part}", self._shard(records[:num_key_fields]), records
        )

    def send_copies(
        self, part: str, records: np.ndarray, prev_word, next_word
    ) -> pa.RecordBatch:
        """Replicate records to the grid cells matching their adjacent words. None matches any."""
        side = self._side(records[0])
        record_idx = np.arange(len(side))
        cell = np.zeros_like(side)
        for neighbour in (prev_word, next_word):
            start = np.zeros_like(side) if neighbour is None else neighbour % side
            stop = side if neighbour is None else start + 1
            source_idx, coord = expand_ranges(start[record_idx], stop[record_idx])
            record_idx, cell = (
                record_idx[source_idx],
                cell[source_idx] * side[record_idx[source_idx]] + coord,
            )
        # Deduplicate, since two cells of a grid may hash to the same shard.
        shard, record_idx = sum_by_key(
            np.stack([self._shard([cell, records[0, record_idx]]), record_idx]), 2
        )
        return self.rows.of(part, shard, records[:, record_idx])

    def count_block(self, block: Block) -> pa.RecordBatch:
        """Route n-grams to shards, pre-aggregating split words, as only they could overload one."""
        grams = ngrams(block, self.order)
        is_split = grams[0] < self.split_words
        gram_counts = sum_by_key(
            _with_unit_counts(grams.compress(is_split, axis=1)), self.order
        )
        unsplit = grams.compress(~is_split, axis=1)
        return pa.concat_batches(
            [
                self.rows.of(
                    f"partial_counts_{self.order}",
                    self.home(gram_counts[:-1]),
                    gram_counts,
                ),
                self.rows.of(f"sightings_{self.order}", self.home(unsplit), unsplit),
            ]
        )

    def count_shard(
        self, shard: int, arrivals: RecordStream
    ) -> Iterator[pa.RecordBatch]:
        gram_counts = _streaming_sum_by_key(arrivals, self.order)
        for order in range(self.order, 2, -1):
            yield self.rows.of(f"counts_{order}", shard, gram_counts)
            yield self._frequencies_at_home(shard, gram_counts)
            gram_counts = sum_by_key(
                np.vstack([_shorter(gram_counts[:-1]), gram_counts[-1]]), order - 1
            )
        split, unsplit = self.split_and_whole(gram_counts)
        yield self.rows.of("counts_2", shard, unsplit)
        yield self._frequencies_at_home(shard, unsplit)
        yield self.send_partial("counts_2", split, 2)

    def count_split(self, _: int, arrivals: RecordStream) -> Iterator[pa.RecordBatch]:
        gram_counts = _streaming_sum_by_key(arrivals, 2)
        yield self.send_copies("counts_2", gram_counts, None, gram_counts[1])
        yield self._frequencies(gram_counts)

    def _frequencies_at_home(
        self, shard: int, gram_counts: np.ndarray
    ) -> pa.RecordBatch:
        histogram = np.stack(np.unique(gram_counts[-1], return_counts=True))
        return self.rows.of(f"frequencies_{len(gram_counts) - 1}", shard, histogram)

    def _frequencies(self, gram_counts: np.ndarray) -> pa.RecordBatch:
        """Return the number of n-grams with each count, grouped by primary shard."""
        table = pa.table(
            {"shard": self.home(gram_counts[:-1]), "count": gram_counts[-1]}
        )
        histogram = table.group_by(["shard", "count"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        part = f"frequencies_{len(gram_counts) - 1}"
        records = matrix(histogram, ["count", "count_all"])
        return self.rows.of(part, histogram["shard"].to_numpy(), records)

    def split_and_whole(self, records: np.ndarray) -> list[np.ndarray]:
        """Separate sorted records into those of split words and those of unsplit words."""
        return np.split(
            records, [np.searchsorted(records[0], self.split_words)], axis=1
        )

    def without_copies(self, shard: int, gram_counts: np.ndarray) -> np.ndarray:
        return (
            gram_counts[:, self.home(gram_counts[:-1]) == shard]
            if len(gram_counts) == 3
            else gram_counts
        )


@dataclass(frozen=True)
class Backoff:
    """A shard layout and the discounts for each n-gram order, starting with unigrams."""

    layout: ShardLayout
    discounts: list[list[int]]

    def taken(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts[order - 1], counts, mode="clip")

    def unigram(self, word_ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, assigning the discounted mass to the unknown word."""
        words = self.layout.words
        leftover_mass = (self.taken(1, words.counts[:-1]) / COUNT_UNITS) @ np.diff(
            words.firsts
        )
        counts = words.of(word_ids)
        adjusted_counts = np.where(
            counts, counts - self.taken(1, counts) / COUNT_UNITS, leftover_mass or 1
        )
        return adjusted_counts / (words.tokens + (leftover_mass == 0))

    def weigh_shard(
        self, shard: int, arrivals: RecordStream, order: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial sums for one order's split contexts, given the final lower-order weights.

        Unsplit contexts depend only on their own shard, so their weights are all computed in the
        pass for the highest order.
        """
        layout, tables = self.layout, _ShardTables(self)
        for part, records in arrivals:
            tables.add(part, records)
        if order == layout.order:
            for n in range(2, order + 1):
                gram_counts = tables.records(f"counts_{n}", n + 1)
                unsplit = gram_counts.compress(
                    gram_counts[0] >= layout.split_words, axis=1
                )
                weights = _compute_backoff_weights(self._context_sums(tables, unsplit))
                tables.add(f"contexts_{n}", weights)
                yield layout.rows.of(f"contexts_{n}", shard, weights)
        gram_counts = tables.records(f"counts_{order}", order + 1)
        split = gram_counts.compress(gram_counts[0] < layout.split_words, axis=1)
        sums = self._context_sums(tables, layout.without_copies(shard, split))
        yield layout.send_partial(f"contexts_{order}", sums, order - 1)

    def _context_sums(
        self, tables: _ShardTables, gram_counts: np.ndarray
    ) -> np.ndarray:
        grams = gram_counts[:-1]
        counts = gram_counts[-1]
        order = len(gram_counts) - 1
        lower_probs = 10 ** tables.log_probability(_shorter(grams)) * PROBABILITY_UNITS
        sums = np.vstack(
            [
                grams[:-1],
                counts,
                self.taken(order, counts),
                lower_probs.astype(np.int64),
            ]
        )
        return sum_by_key(sums, order - 1)

    def weigh_split(
        self, _: int, arrivals: RecordStream, order: int
    ) -> Iterator[pa.RecordBatch]:
        weights = _compute_backoff_weights(_streaming_sum_by_key(arrivals, order - 1))
        prev_word = weights[1] if order > 2 else None
        yield self.layout.send_copies(f"contexts_{order}", weights, prev_word, None)

    def ask(self, block: Block, groups: Sequence[int]) -> pa.RecordBatch:
        """Route each token's n-gram and document id to its shard, for shards in ``groups`` only."""
        grams = ngrams(block, self.layout.order)
        shard = self.layout.home(grams)
        selected = np.flatnonzero(np.isin(shard % SHARD_GROUPS, groups, kind="sort"))
        queries = np.vstack(
            [
                grams.take(selected, axis=1),
                np.repeat(block.doc_ids, block.lengths)[selected],
            ]
        )
        return self.layout.rows.of(
            f"tokens_{self.layout.order}", shard[selected], queries
        )

    def answer(
        self, _: int, arrivals: RecordStream, collectors: int
    ) -> Iterator[pa.RecordBatch]:
        """Score a shard's tokens, which sort after its model tables, and yield per-document sums.

        A long document has a partial sum in nearly every shard, though never more sums than
        tokens. The sums are therefore packed many to a row, like the tokens, and hash-partitioned
        across ``collectors`` reducers.
        """
        tables = _ShardTables(self)
        for part, records in arrivals:
            if not part.startswith("tokens"):
                tables.add(part, records)
                continue
            log_probs = np.rint(
                tables.log_probability(records[:-1]) * LOG_UNITS
            ).astype(np.int64)
            starts = np.flatnonzero(run_starts(records[-1]))
            sums = np.stack([records[-1, starts], np.add.reduceat(log_probs, starts)])
            reducer_ids = (_hash_records(sums[:1]) >> 32).view(np.int64) % collectors
            yield self.layout.rows.of("scores", reducer_ids, sums)


def collect_scores(_: int, arrivals: RecordStream) -> Iterator[pa.RecordBatch]:
    """Sum the partial scores sent to one reducer into a ``units`` total per ``doc_id``."""
    yield pa.record_batch(list(_streaming_sum_by_key(arrivals, 1)), ["doc_id", "units"])


def _compute_backoff_weights(sums: np.ndarray) -> np.ndarray:
    """Normalise contexts from their summed counts, discounts and lower-order probabilities.

    The backoff weight scales the lower order so that unseen words get exactly the discounted mass.
    If nothing was discounted, the divisor is increased by one to avoid zero probabilities.
    """
    total, discount, lower_mass = sums[-3:]
    divisor = total + (discount == 0)
    leftover_mass = np.where(discount, discount / COUNT_UNITS, 1)
    weight = (
        leftover_mass
        / divisor
        * PROBABILITY_UNITS
        / np.maximum(PROBABILITY_UNITS - lower_mass, 1)
    )
    return np.vstack(
        [sums[:-3], divisor, np.rint(np.log10(weight) * LOG_UNITS).astype(np.int64)]
    )


class _ShardTables:
    """The model's lookup tables for one shard, indexed by 64-bit key hashes."""

    def __init__(self, backoff: Backoff):
        self._backoff = backoff
        self._records: dict[str, np.ndarray] = {}
        self._indexes: dict[str, pd.Index] = {}

    def add(self, part: str, records: np.ndarray) -> None:
        self._records[part] = np.hstack([self.records(part, len(records)), records])
        self._indexes.pop(part, None)

    def records(self, part: str, num_fields: int) -> np.ndarray:
        return self._records.get(part, np.empty((num_fields, 0), np.int64))

    def _find(self, part: str, keys: np.ndarray, num_value_fields: int) -> np.ndarray:
        """Look up the values for ``keys``, returning zeros for missing keys."""
        records = self.records(part, len(keys) + num_value_fields)
        if part not in self._indexes:
            self._indexes[part] = pd.Index(_hash_records(records[: len(keys)]))
        values = np.pad(records[len(keys) :], ((0, 0), (0, 1)))
        return values.take(self._indexes[part].get_indexer(_hash_records(keys)), axis=1)

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Return Katz log10 probabilities: discounted if seen, else the weighted lower order."""
        order = len(grams)
        if order == 1:
            return np.log10(self._backoff.unigram(grams[0]))
        (counts,) = self._find(f"counts_{order}", grams, 1)
        divisor, weight = self._find(f"contexts_{order}", grams[:-1], 2)
        seen, log_probs = counts > 0, weight / LOG_UNITS
        discounted = counts - self._backoff.taken(order, counts) / COUNT_UNITS
        log_probs[seen] = np.log10(discounted[seen] / divisor[seen])
        log_probs[~seen] += self.log_probability(_shorter(grams[:, ~seen]))
        return log_probs
