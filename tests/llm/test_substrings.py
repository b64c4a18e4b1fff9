from __future__ import annotations

import random

import pytest

from catchment.llm import substrings
from catchment.llm.substrings import drop_repeats
from tests.llm import brute
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, table


def make_overlapping_texts() -> list[str]:
    """Generate overlapping excerpts of a few passages, one of which appears in a third of them. Add
    texts over a two-letter alphabet, where seeds match some members of their group but not the first.
    """
    rng = random.Random(3)
    passages = [generate_text(f"passage {n}", 40).split() for n in range(12)]
    texts = []
    for doc_id in range(150):
        start, stop = sorted(rng.sample(range(41), 2))
        excerpt = passages[0] if doc_id % 3 == 0 else rng.choice(passages)[start:stop]
        texts.append(
            " ".join(
                [
                    generate_text(doc_id, doc_id % 9),
                    *excerpt,
                    generate_text(-doc_id, doc_id % 7),
                ]
            )
        )
    return texts + [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]


@pytest.mark.parametrize("window, anchor_words", [(12, 3), (35, 12), (2, 12)])
def test_window_deduplication_matches_brute_force(
    tight, monkeypatch, window, anchor_words
):
    monkeypatch.setattr(substrings, "_GROUP_SEEDS", 8)
    texts = make_overlapping_texts()
    cleaned_rows = drop_repeats(documents(tight, texts), window, anchor_words).collect()
    expected = brute.deduplicate_word_windows(dict(enumerate(texts)), window)
    assert {row.doc_id: brute.words(row.text) for row in cleaned_rows} == expected
    for row in cleaned_rows:
        assert row.n_words - row.n_removed == len(expected[row.doc_id])
        assert all(a.stop < b.start for a, b in zip(row.repeats, row.repeats[1:]))


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["keep\nthis  a b c\tand\n\nthat", "a\n\nb   c"]
    cleaned_df = drop_repeats(documents(spark, texts), 3).select("text", "repeats")
    assert collect_sorted(cleaned_df) == [
        ("", [(0, 3)]),
        ("keep\nthis  and\n\nthat", [(2, 5)]),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = table(
        spark,
        DOC_SCHEMA,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (8, EDGE_CASE_TEXTS[8]),
            (None, EDGE_CASE_TEXTS[8]),
        ],
    )
    cleaned_df = drop_repeats(with_conflicting_columns(docs_df))
    assert collect_sorted(
        cleaned_df.select("doc_id", "text", "n_words", "n_removed")
    ) == [
        (
            (6, "", 3_000, 3_000)
            if doc_id == 6
            else (doc_id, text, len(brute.words(text)), 0)
        )
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_columns_preserved(cleaned_df, "n_words", "repeats")
    assert drop_repeats(docs_df.limit(0)).collect() == []


def test_distinguishes_words_whose_hashes_collide_in_low_bits(spark):
    context = generate_text("before", 17), generate_text("after", 17)
    texts = [f" {word} ".join(context) for word in ("w6164", "w10661")]
    assert collect_sorted(
        drop_repeats(documents(spark, texts)).select("n_removed")
    ) == [(0,), (0,)]
