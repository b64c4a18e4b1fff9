from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from catchment.llm.shingles import SHINGLES_PER_BATCH, shingle_hashes
from catchment.llm.simhash import fingerprints
from tests.llm import brute
from tests.llm.support import EDGE_CASE_TEXTS, generate_text


def hash_shingles_batched(
    texts: list[bytes | None], length: int
) -> list[tuple[int, int]]:
    batches = shingle_hashes(pa.array(texts, pa.binary()).view(pa.string()), length)
    return [
        pair
        for text_indices, hashes in batches
        for pair in zip(text_indices.tolist(), hashes.tolist())
    ]


def hash_shingles_individually(
    texts: list[bytes | None], length: int
) -> list[tuple[int, int]]:
    return [
        (text_index, xxh64_intdigest(b" ".join(words[start : start + length]), 42))
        for text_index, text in enumerate(texts)
        if (words := (text or b"").split())
        for start in range(max(len(words) - length + 1, 1))
    ]


def test_hashes_match_xxhash_across_word_lengths():
    texts = [bytes(range(255, 255 - length, -1)) for length in range(100)] * 6
    assert hash_shingles_batched(texts, 1) == hash_shingles_individually(texts, 1)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.lists(st.binary(max_size=14)).map(b" ".join), max_size=6),
    st.integers(1, 5),
)
def test_hashes_match_xxhash_for_arbitrary_bytes(texts, length):
    assert hash_shingles_batched(texts, length) == hash_shingles_individually(
        texts, length
    )


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_simhash_bit_counts_accumulate_across_batches_without_16_bit_overflow(kind):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 2 * SHINGLES_PER_BATCH),
        "Same " * 70_000,
        "the end",
    ]
    actual = fingerprints(pa.array(texts, pa.string()).cast(kind), 3).to_pylist()
    assert [fingerprint % 2**64 for fingerprint in actual] == [
        brute.simhash(text) for text in texts
    ]
