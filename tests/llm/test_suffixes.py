from __future__ import annotations

import os
import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catchment.llm import suffixes
from catchment.llm.induced_sorting import permuted_lcp, suffix_array
from catchment.llm.suffixes import drop_repeated_bytes
from tests.llm import brute
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table


def collect_results(cleaned_df) -> list[tuple]:
    rows = cleaned_df.orderBy("doc_id", "text").collect()
    return [
        (list(map(tuple, row["removed_spans"])), bytes(row["kept_bytes"]))
        for row in rows
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=30),
    st.integers(1, 12),
    st.integers(1, 300),
)
def test_suffix_array_and_lcp_match_brute_force(pattern, num_repeats, last_symbol):
    symbols = [*pattern * num_repeats, last_symbol, 0]
    text = np.array(symbols, np.uint16)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: symbols[start:])
    previous, lcp = permuted_lcp(text, order)
    assert lcp.tolist() == [
        len(os.path.commonprefix([symbols[start:], symbols[previous_start:]]))
        for start, previous_start in enumerate(previous)
    ]


def test_duplicate_spans_must_reach_min_length_without_crossing_documents(spark):
    long, short, split_text = (
        generate_text(seed, 200)[:size] for seed, size in enumerate((400, 399, 400))
    )
    repeated = generate_text("twice", 90)
    texts = [
        f"<{long}>",
        f"[{long}]",
        f"<{short}>",
        f"[{short}]",
        split_text[:200],
        split_text[200:],
    ]
    texts += [
        split_text,
        f"{repeated}|{generate_text('between', 50)}|{repeated}",
        "y" * 401,
        "z" * 400,
    ]
    texts += [f"é{long}", f"©{long}"]
    results = collect_results(
        drop_repeated_bytes(table(spark, DOC_SCHEMA, enumerate(texts)).coalesce(1))
    )
    assert results == brute.remove_repeated_bytes(texts, 400)
    assert [len(spans) for spans, _ in results] == [1, 1, 0, 0, 0, 0, 0, 2, 1, 0, 1, 1]
    # The two leading characters share their last UTF-8 byte, so the removed span starts mid-character.
    assert [kept_bytes for _, kept_bytes in results[-2:]] == [b"\xc3", b"\xc2"]


def test_shard_sizes_stay_bounded_with_frequent_passages(tight):
    passages = (
        generate_text("nearly long enough", 50)[:95],
        generate_text("long enough", 50)[:130],
    )
    texts = [
        f"{generate_text(n, 20)}{n}{passages[n % 2]}{n}{generate_text(-n, 20)}"
        for n in range(1, 600)
    ]
    texts += [generate_text("copied", 40)] * 200
    original_fn = suffixes.repeats_in_shard
    oversized_shards = tight.sparkContext.accumulator(0)

    def repeats_in_shard_spy(segments, length):
        oversized_shards.add(int(segments["data"].nbytes > 24_000))
        return original_fn(segments, length)

    with patch.object(suffixes, "repeats_in_shard", repeats_in_shard_spy):
        cleaned_df = drop_repeated_bytes(
            documents(tight, texts), 100, shard_bytes=8_000
        )
    assert collect_results(cleaned_df) == brute.remove_repeated_bytes(texts, 100)
    assert oversized_shards.value == 0


@pytest.mark.parametrize("length", [1, 14])
def test_matches_brute_force_on_two_letter_alphabet(tight, length):
    rng = random.Random(length)
    texts = [
        "c",
        *("".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(120)),
    ]
    cleaned_df = drop_repeated_bytes(documents(tight, texts), length, shard_bytes=2_000)
    assert collect_results(cleaned_df) == brute.remove_repeated_bytes(texts, length)


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (None, generate_text("first", 100)),
        (None, generate_text("second", 100)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [(50, generate_text("repeated row", 100))] * 2 + [
        (51, generate_text(n, 100)) for n in (1, 2)
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    docs_df = with_conflicting_columns(table(spark, DOC_SCHEMA, rows)).selectExpr(
        "*", "1 AS data", "2 AS kept_bytes"
    )
    cleaned_df = drop_repeated_bytes(docs_df)
    assert collect_results(cleaned_df) == brute.remove_repeated_bytes(
        [text for _, text in rows], 400
    )
    assert_columns_preserved(cleaned_df)
    assert drop_repeated_bytes(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="positive"):
        drop_repeated_bytes(docs_df, 0)
