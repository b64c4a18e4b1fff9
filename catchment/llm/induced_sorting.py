"""Suffix array construction (SA-IS) and the permuted LCP array for a single shard.

Implements Nong, Zhang and Chan, "Linear suffix array construction by almost pure
induced-sorting" (2009), and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix
array" (2009). The input text is an array of symbols terminated by a unique 0 sentinel.
"""

from __future__ import annotations

import numpy as np

from catchment.kernels.arrays import rank_in_run

_PENDING = -1
_MIN_LOOKAHEAD = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    sizes = np.bincount(text)
    if sizes.max() == 1:
        return _invert_permutation((np.cumsum(sizes) - 1)[text])
    buckets = _Buckets(text, sizes)
    lms_positions = np.flatnonzero(buckets.smaller[1:] & ~buckets.smaller[:-1]) + 1
    reduced_text = _name_substrings(
        text, lms_positions, buckets.induce_from(lms_positions)
    )
    return buckets.induce_from(lms_positions[suffix_array(reduced_text)])


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, those smaller than the next suffix.

    Within a run of equal symbols, the type is determined by the symbol after the run.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.repeat(
        text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)
    )
    return np.append(is_s_type, True)


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type before S-type in each bucket."""

    def __init__(self, text: np.ndarray, sizes: np.ndarray):
        self.smaller = _classify_suffixes(text)
        self._text, self._stops = text, np.cumsum(sizes)
        self._starts = self._stops - sizes
        s_counts = np.bincount(text[self.smaller], minlength=len(sizes))
        types = np.tile([False, True], len(sizes))
        self._small_slots = np.repeat(
            types, np.column_stack([sizes - s_counts, s_counts]).ravel()
        )
        self._larger_before = np.roll(text * ~self.smaller, 1)
        self._smaller_before = np.roll(text * self.smaller, 1)

    def induce_from(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the leftmost S-type (LMS) suffixes.

        If the LMS suffixes are sorted, the result is the suffix array. Otherwise, they still
        appear in the result sorted by their LMS substrings.
        """
        order = np.where(self._small_slots, 0, _PENDING)
        seeds = lms_positions[self._text[lms_positions].argsort(kind="stable")][::-1]
        symbols = self._text[seeds]
        order[self._stops[symbols] - 1 - rank_in_run(symbols)] = seeds
        _induce_sort(order, self._larger_before, self._starts.copy())
        order[1:][self._small_slots[1:]] = _PENDING
        reversed_order = order[::-1].copy()
        _induce_sort(reversed_order, self._smaller_before, len(order) - self._stops)
        return reversed_order[::-1]


def _induce_sort(
    order: np.ndarray, prev_symbols: np.ndarray, next_slot: np.ndarray
) -> None:
    """Scan ``order`` and place each suffix's predecessor in the next free slot of its bucket.

    Suffixes with a 0 in ``prev_symbols`` are skipped. All slots before the first pending one are
    known and only write to slots ahead of them, so each such run is one vectorized step.
    """
    offset, n_ready = 0, 0
    while offset < len(order):
        lookahead = order[offset : offset + 2 * n_ready + _MIN_LOOKAHEAD]
        n_ready = int((lookahead == _PENDING).argmax()) or len(lookahead)
        offset += n_ready
        symbols = prev_symbols.take(lookahead[:n_ready])
        (source_indices,) = (symbols != 0).nonzero()
        source_indices = source_indices.take(
            symbols.take(source_indices).argsort(kind="stable")
        )
        symbols = symbols.take(source_indices).astype(np.intp)
        slots = next_slot.take(symbols) + rank_in_run(symbols)
        order[slots] = lookahead.take(source_indices) - 1
        next_slot[symbols] = slots + 1


def _name_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its dense rank."""
    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    ranked = lms_index.take(order)
    ranked = ranked[ranked >= 0].astype(np.intp)
    starts = lms_positions[ranked]
    sizes = np.diff(lms_positions, append=lms_positions[-1])[ranked] + 1
    same_size = np.flatnonzero(sizes[1:] == sizes[:-1])
    lcp = _common_prefix_lengths(
        text, starts[same_size], starts[same_size + 1], sizes[same_size]
    )
    is_new = np.ones(len(ranked), bool)
    is_new[same_size + 1] = lcp < sizes[same_size]
    reduced_text = np.empty(len(ranked), np.min_scalar_type(is_new.sum()))
    reduced_text[ranked] = np.cumsum(is_new) - 1
    return reduced_text


def _common_prefix_lengths(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, limits: np.ndarray | None = None
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions, capped at ``limits`` if given."""
    lengths = np.zeros(len(a), np.intp)
    pair_ids = np.arange(len(a))
    offset = 0
    while len(pair_ids):
        is_match = text[offset:].take(a, mode="clip") == text[offset:].take(
            b, mode="clip"
        )
        if limits is not None:
            is_match &= limits.take(pair_ids) > offset
        (active,) = is_match.nonzero()
        pair_ids = pair_ids.take(active)
        a = a.take(active)
        b = b.take(active)
        offset += 1
        lengths[pair_ids] = offset
    return lengths


def permuted_lcp(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``order`` and their LCP length, indexed by text position.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous
    position. Only the remaining (irreducible) positions are compared directly.
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols.take(predecessors))
    match_ends = np.arange(len(text))
    match_ends[irreducible] += _common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(len(text))
