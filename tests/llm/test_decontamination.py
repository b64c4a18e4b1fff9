from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from catchment.llm.decontamination import (
    MatchCriteria,
    lcs_length,
    find_benchmark_items,
    match_benchmark_items,
    build_position_masks,
)
from catchment.llm.lsa import PASSAGE_WORDS, LsaConfig, TokenizedTexts, fit_term_vectors
from tests.llm import brute
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, table

ITEM_SCHEMA = "item_id bigint, text string, answer string"
short_lists = st.lists(st.integers(0, 4), max_size=70)


def make_terms_df(spark, texts: list[str]):
    return spark.createDataFrame(
        pa.table({"terms": TokenizedTexts.of(pa.array(texts)).packed()})
    )


@settings(deadline=None)
@given(short_lists, short_lists)
def test_lcs_length_matches_dynamic_programming(a, b):
    assert lcs_length(build_position_masks(a), len(a), b) == brute.common_subsequence(
        a, b
    )


def test_randomized_svd_finds_leading_subspace(tight):
    rng = np.random.default_rng(0)
    topics = [rng.permutation(200)[:PASSAGE_WORDS].astype(np.uint32) for _ in range(9)]
    passages = [topic for i, topic in enumerate(topics) for _ in range(2**i)]
    corpus, query = (
        table(
            tight, "terms binary", [(terms.tobytes(),) for terms in term_arrays]
        ).repartition(3)
        for term_arrays in (passages, topics[:1])
    )
    counts = np.array(
        [np.bincount(terms, minlength=200) for terms in [*passages, topics[0]]], float
    )
    idf = 1 + np.log(len(counts) / np.maximum(counts.sum(0), 1))
    counts[-1] *= np.sqrt(len(passages))
    _, singular_values, exact = (factor[:4] for factor in np.linalg.svd(counts * idf))
    fitted = (
        fit_term_vectors(corpus, query, LsaConfig(rank=4, slots=200))[:-1]
        / idf[:, None]
    )
    assert np.allclose(
        abs(exact @ fitted),
        np.diag(np.sqrt(singular_values / singular_values[0])),
        atol=1e-3,
    )


def test_synonym_absent_from_benchmark_gets_similar_vector(spark):
    topics = {"car": "road", "automobile": "road", "banana": "fruit", "violin": "music"}
    texts = [
        " ".join([word, *(f"{topic}{n}" for n in range(9))])
        for word, topic in topics.items()
    ]
    config = LsaConfig(rank=3)
    vectors = fit_term_vectors(
        make_terms_df(spark, texts * 20), make_terms_df(spark, texts[:1]), config
    )
    word_vectors = vectors[
        TokenizedTexts.of(pa.array(topics.keys())).terms % config.slots
    ]
    car, automobile, banana, _ = word_vectors / np.linalg.norm(
        word_vectors, axis=1, keepdims=True
    )
    assert car @ automobile > 0.99 and abs(car @ banana) < 0.01


def test_finds_all_items_at_any_offset_without_false_positives(tight):
    items = [generate_text(f"item {n}", 12 + n % 70) for n in range(300)]
    texts = [
        f"{generate_text(n, n % 50)} {item} {generate_text(-n, n % 37)}"
        for n, item in enumerate(items)
    ]
    docs = documents(
        tight, texts + [generate_text(f"clean {n}", 300) for n in range(200)]
    )
    benchmark = table(tight, "item_id bigint, text string", enumerate(items))
    matches = find_benchmark_items(docs, benchmark)
    assert collect_sorted(matches.select("doc_id", "item_id", "overlap")) == [
        (n, n, 1) for n in range(300)
    ]
    blockwise_matches = find_benchmark_items(docs, benchmark, block_words=3_000)
    assert np.allclose(
        collect_sorted(blockwise_matches), collect_sorted(matches), rtol=0, atol=2e-4
    )


def test_finds_exact_copies_of_short_items_in_large_benchmark(spark):
    items = [f"q{n} {generate_text(f'short {n}', 1 + n % 13)}" for n in range(260)]
    texts = [
        f"{generate_text(n, n % 50)} {item} {generate_text(-n, n % 37)}"
        for n, item in enumerate(items)
    ]
    items += [generate_text(f"filler {n}", 50) for n in range(700)]
    assert 225_000 < sum(len(item) + 8 for item in items) < 250_000
    docs = table(spark, DOC_SCHEMA, enumerate(texts + items[0].split())).coalesce(1)
    matches = find_benchmark_items(
        docs, table(spark, "item_id long, text string", enumerate(items))
    )
    assert collect_sorted(matches.select("doc_id", "item_id", "overlap")) == [
        (n, n, 1) for n in range(260)
    ]


def test_long_excerpt_matches_regardless_of_item_length(spark):
    item = [f"w{n}" for n in range(200)]
    sizes = [12, 13, 60, 120] * 20
    excerpts = (" ".join(item[n : n + size]) for n, size in enumerate(sizes))
    texts = [
        f"{generate_text(n, n)} {excerpt} {generate_text(-n, n % 7)}"
        for n, excerpt in enumerate(excerpts)
    ]
    benchmark = table(spark, ITEM_SCHEMA, [(1, " ".join(item), None)])
    matches = find_benchmark_items(documents(spark, texts), benchmark)
    assert collect_sorted(matches.select("doc_id", "overlap")) == [
        (n, size / 200) for n, size in enumerate(sizes) if size >= 13
    ]


def test_paraphrase_matches_only_with_its_answer(spark):
    question = generate_text("question", 40).split()
    answer = "forty two"
    paraphrase = " ".join(
        "other" if n % 5 < 2 else word for n, word in enumerate(question)
    )
    quoted_uppercase = "“" + "”, “".join(question).upper() + "”"
    snippets = [
        f"{paraphrase} Forty-two!",
        f"{paraphrase} forty three",
        quoted_uppercase,
        answer,
    ]
    texts = [
        f"{generate_text(n, 100)} {snippet} {generate_text(-n, 100)}"
        for n, snippet in enumerate(snippets)
    ]
    benchmark = table(
        spark,
        ITEM_SCHEMA,
        [(1, " ".join(question), answer), (2, generate_text(9, 30), None)],
    )
    matches = find_benchmark_items(documents(spark, texts), benchmark)
    assert collect_sorted(matches.select("doc_id", "item_id", "answered")) == [
        (0, 1, True),
        (2, 1, False),
    ]


def test_paraphrase_retrieval_has_high_recall_against_brute_force(spark):
    """Every fourth word of an item is replaced, so no long n-gram is left for an exact lookup."""
    items = [generate_text(f"item {n}", 20 + n % 40).split() for n in range(60)]
    paraphrases = [
        [f"x{n}{w}" if n % 4 == 1 else w for n, w in enumerate(item)] for item in items
    ]
    texts = [
        f"{generate_text(n, n % 40)} {' '.join(words)} {generate_text(-n, 9)}"
        for n, words in enumerate(paraphrases)
    ]
    texts += [generate_text(n, 60) for n in range(100, 120)]
    expected = {
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
        if brute.common_subsequence(item, text.split()) >= 0.7 * len(item)
    }
    docs = documents(spark, texts)
    benchmark = table(
        spark, ITEM_SCHEMA, [(n, " ".join(item), None) for n, item in enumerate(items)]
    )
    actual = set(
        collect_sorted(
            find_benchmark_items(docs, benchmark).select("doc_id", "item_id")
        )
    )
    assert (
        len(expected) == 60
        and actual <= expected
        and len(actual) >= 0.9 * len(expected)
    )
    assert find_benchmark_items(
        docs, benchmark, evidence=MatchCriteria(min_cosine=2)
    ).isEmpty()


def test_common_phrase_confirms_contamination_only_with_its_answer(spark):
    preamble = generate_text("preamble", 13)
    question = generate_text("question", 30)
    items = [
        (1, "of course", "forty two"),
        (2, f"{preamble} {question}", ""),
        (3, "odd pair", ""),
    ]
    texts = [
        f"{generate_text(n, 50)} of course {generate_text(-n, 20)} {preamble} {n}"
        for n in range(60)
    ]
    texts += [
        "Of course: forty-two",
        *(f"{n} {items[1][1]}" for n in range(60)),
        *["odd pair"] * 9,
    ]
    matches = match_benchmark_items(
        documents(spark, texts), table(spark, ITEM_SCHEMA, items)
    )
    assert collect_sorted(matches.where("proven").select("doc_id", "item_id")) == [
        *enumerate([1, *[2] * 60, *[3] * 9], 60)
    ]
    assert collect_sorted(matches.where("NOT proven").groupBy("item_id").count()) == [
        (1, 60),
        (2, 60),
    ]


def test_reports_last_window_on_ties(spark):
    item = generate_text("item", 2 * PASSAGE_WORDS)
    filler = " ".join(map(str, range(4 * PASSAGE_WORDS)))
    docs = documents(spark, [f"{item} {filler} {item} {filler}"])
    matches = find_benchmark_items(docs, table(spark, ITEM_SCHEMA, [(1, item, None)]))
    assert collect_sorted(matches) == [(0, 1, 1.0, True, 1.0, 6 * PASSAGE_WORDS)]


def test_handles_edge_case_rows_and_empty_input(spark):
    item = " ".join(EDGE_CASE_TEXTS[8].split()[-20:])
    docs = with_conflicting_columns(
        table(
            spark,
            DOC_SCHEMA,
            [*enumerate(EDGE_CASE_TEXTS), *[(None, item), (9, item)] * 2],
        )
    )
    items = [
        (1, item, None),
        (1, item, None),
        (2, None, None),
        (3, "", "x"),
        (None, "One", None),
    ]
    benchmark = table(spark, ITEM_SCHEMA, items)
    assert collect_sorted(
        find_benchmark_items(docs, benchmark).select("doc_id", "item_id")
    ) == [(doc_id, 1) for doc_id in (8, 9, 9, None, None)]
    assert find_benchmark_items(docs.limit(0), benchmark).collect() == []
    for empty_benchmark in (benchmark.limit(0), benchmark.where("item_id = 2")):
        assert find_benchmark_items(docs, empty_benchmark).collect() == []
