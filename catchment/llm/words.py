"""Vectorised word splitting and hashing for batches of texts."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# ASCII whitespace, for a regex character class in a raw SQL string. Anything else is part of a word.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
SEED = 42

_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_HASH_BASE = 0x9E3779B97F4A7C15


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text word counts."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), words.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, but lowercase the text and treat punctuation as whitespace."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(bytearray(data).translate(_WORD_BYTE_TABLE), np.uint8)
    # Typographic spaces, dashes and quotes (U+2000 to U+203F) are three bytes starting with E2 80.
    lead_positions = np.flatnonzero(data == 0xE2)
    data[lead_positions[data[lead_positions + 1] == 0x80, None] + np.arange(3)] = 32
    return split_words(to_binary_array(data, offsets).view(pa.string()))


def xxhash64_words(words: pa.Array) -> np.ndarray:
    """Return the same hashes as Spark's ``xxhash64``, as unsigned integers."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, word_bytes, repeat(SEED)), np.uint64, len(words)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of every word, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    return xxhash64_words(encoded.dictionary)[encoded.indices.to_numpy()]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that each output bit depends on every input bit."""
    for multiplier in _MULTIPLIERS:
        values = (values ^ (values >> np.uint64(30))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``length`` values via prefix sums mod 2 ** 64."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(values), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.insert(
        np.cumsum(mix_bits(values.astype(np.uint64)) * powers), 0, 0
    )
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return mix_bits(window_sums * inverse_powers[: len(window_sums)])
