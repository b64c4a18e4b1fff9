"""Vectorized XXH64 hashing of the word shingles in a batch of texts.

Words are stored in a single buffer, each followed by one space, so every shingle can be hashed as
a slice of that buffer without concatenating its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from catchment.kernels.arrays import expand_ranges
from catchment.llm.words import SEED, flatten_bytes, lengths_to_offsets, split_words

# Small enough for a batch to fit in the CPU cache and for its counts to fit in 16 bits.
SHINGLES_PER_BATCH = 2**14
# Tokenized words and their offsets take about fifteen times the memory of the raw text.
_TEXTS_PER_BATCH = 256

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
# XXH64 takes a bounded number of steps for inputs shorter than this.
_STRIPE_BYTES = 32


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (text indices, hashes) for all space-joined shingles, in order.

    A text with fewer than ``shingle_words`` words yields one shingle. Null or blank text yields none.
    """
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        for text_indices, hashes in _hash_texts(
            texts[start : start + _TEXTS_PER_BATCH], shingle_words
        ):
            yield start + text_indices, hashes


def _hash_texts(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words, lengths = split_words(texts)
    data, offsets = flatten_bytes(pc.binary_join_element_wise(words, "", " "))
    data = data.tobytes() + bytes(8)
    spans = np.minimum(lengths, shingle_words)
    text_starts = lengths_to_offsets(lengths)[:-1]
    text_indices, shingle_starts = expand_ranges(
        text_starts, text_starts + lengths - spans + (lengths > 0)
    )
    for start in range(0, len(text_indices), SHINGLES_PER_BATCH):
        batch = slice(start, start + SHINGLES_PER_BATCH)
        batch_text_indices = text_indices[batch]
        first_words = shingle_starts[batch]
        yield batch_text_indices, _hash_slices(
            data,
            offsets[first_words],
            offsets[first_words + spans[batch_text_indices]] - 1,
        )


def _hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash short slices vectorized, and long ones individually as they amortize the call cost."""
    is_short = stops - starts < _STRIPE_BYTES
    hashes = np.empty(len(starts), np.uint64)
    hashes[is_short] = _hash_short(data, starts[is_short], stops[is_short])
    long_slices = map(
        data.__getitem__,
        map(slice, starts[~is_short].tolist(), stops[~is_short].tolist()),
    )
    hashes[~is_short] = np.fromiter(
        map(xxh64_intdigest, long_slices, repeat(SEED)), np.uint64
    )
    return hashes


def _hash_short(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute XXH64 without the stripe loop. ``data`` must extend eight bytes past every slice."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = stops - starts
    state = lengths.astype(np.uint64) + (SEED + _P5)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        lane = (
            _rotate_left(uint64_view[np.minimum(starts + offset, stops)] * _P2, 31)
            * _P1
        )
        state = np.where(
            lengths >= offset + 8, _rotate_left(state ^ lane, 27) * _P1 + _P4, state
        )
    tail = uint64_view[stops - (lengths & 7)]
    has_four_bytes = (lengths & 4) > 0
    state = np.where(
        has_four_bytes,
        _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3,
        state,
    )
    tail = np.where(has_four_bytes, tail >> 32, tail)
    for offset in range(3):
        lane = (tail >> 8 * offset & 0xFF) * _P5
        state = np.where(
            (lengths & 3) > offset, _rotate_left(state ^ lane, 11) * _P1, state
        )
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
