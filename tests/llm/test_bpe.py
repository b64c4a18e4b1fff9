from __future__ import annotations

import os
import sys
from itertools import batched, pairwise

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from catchment.llm import bpe
from catchment.llm.jobs import TOKENIZER_FILE, default_tokenizer
from catchment.llm.pieces import library_splitter
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_sorted, table


@pytest.fixture(scope="module")
def tokenizer():
    return default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0), st.integers(0)), max_size=14),
    st.text("ab", min_size=1),
)
def test_backtracking_matches_naive_bpe_for_arbitrary_merges(merge_indices, text):
    tokens, merges = ["a", "b"], []
    for left, right in merge_indices:
        pair = tokens[left % len(tokens)], tokens[right % len(tokens)]
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    parts = list(text)
    while candidates := [
        (merges.index(p), pos) for pos, p in enumerate(pairwise(parts)) if p in merges
    ]:
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    ids = {
        token: token_id
        for token_id, token in enumerate([*tokens[2:], *map(chr, range(256))])
    }
    encoded = bpe.PieceEncoder(bpe.Tokenizer(ids, merges, {})).encode(text)
    assert np.frombuffer(encoded, "<u4").tolist() == [ids[part] for part in parts]


def test_edge_case_texts_match_library_encoding_and_round_trip(
    spark, tokenizer, library
):
    rng = np.random.default_rng(0)
    fragments = [
        *" \n\t\r'sdtmlve0.é漢🙂 \x85\x1ć­²",
        "<|endoftext|>",
        "<|end",
        "  ",
        "'LL",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choice(fragments, n % 40)) for n in range(1_500)),
    ]
    texts += [
        "".join(map(chr, range(0x530))),
        "".join(rng.choice(list("aeinrst"), 30_000)),
    ]
    docs = table(
        spark, DOC_SCHEMA, [*enumerate(texts), (None, "again"), (None, "again")]
    )
    decoded = bpe.decode(
        bpe.encode(with_conflicting_columns(docs), tokenizer), tokenizer
    )
    assert [
        row[1:] for row in collect_sorted(decoded.select("doc_id", "token_ids", "text"))
    ] == [
        (library.encode(text or "", add_special_tokens=False).ids, text or "")
        for text in [*texts, "again", "again"]
    ]
    assert_columns_preserved(decoded, "token_ids")
    assert bpe.decode(bpe.encode(docs.limit(0), tokenizer), tokenizer).collect() == []


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer, library):
    rng = np.random.default_rng(1)
    id_lists = [
        rng.integers(upper_bound, size=20).tolist()
        for upper_bound in (256, 52_000)
        for _ in range(50)
    ]
    df = table(
        spark,
        "n int, token_ids array<int>",
        enumerate([*id_lists, None, [None, -1, 64]]),
    )
    assert [row.text for row in bpe.decode(df, tokenizer).sort("n").collect()] == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_character_classes_match_library_for_all_code_points(library):
    """Splits reveal the class: letters group with 'a', digits with '0', and spaces with their neighbours."""
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    for batch in batched(characters, 2**16):
        text = "".join(
            f"a{char}0{char}#" if char < "\u3100" else f"a{char}0" for char in batch
        )
        pieces = library.pre_tokenizer.pre_tokenize_str(text)
        assert library_splitter().split(text) == [
            text[start:stop] for _, (start, stop) in pieces
        ]


def test_recent_unicode_letters_match_library_encoding(spark, tokenizer, library):
    code_points = [0x558, *range(0x500, 0xD800, 97), *range(0xE000, 0x40000, 97)]
    texts = [f"a {chr(code)}'s 1{chr(code)}" for code in code_points]
    encoded = bpe.encode(table(spark, DOC_SCHEMA, enumerate(texts)), tokenizer).drop(
        "text"
    )
    assert collect_sorted(encoded) == [
        (n, encoding.ids) for n, encoding in enumerate(library.encode_batch(texts))
    ]
