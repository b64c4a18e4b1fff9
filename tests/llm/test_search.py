from __future__ import annotations

import math
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from catchment.llm import search
from catchment.llm.ball_tree import BallTree, SparseRows, ceil_sqrt
from catchment.llm.search import LexicalIndex, rank_documents
from tests.llm import brute
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table

QUERY_SCHEMA = "item_id bigint, text string"


def to_sparse(dense: np.ndarray) -> SparseRows:
    row, term = np.nonzero(dense)
    return SparseRows(len(dense), row, term, dense[row, term])


def brute_force_top_k(
    rows: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
) -> list[tuple]:
    return [
        (query, row, scores[row])
        for query, scores in enumerate(queries @ rows.T)
        for row in np.argsort(-scores, kind="stable")[:k]
        if scores[row] >= min_scores[query]
    ]


def assert_ranks(ranked_df, docs, queries, k: int) -> None:
    assert Counter(map(tuple, ranked_df.collect())) == Counter(
        brute.top_k_documents(docs, queries, k)
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 120),
    st.integers(1, 4),
    st.sampled_from([3, 10**6]),
)
def test_ball_tree_search_matches_brute_force_including_ties(
    seed, num_rows, k, max_weight
):
    rng = np.random.default_rng(seed)
    rows = rng.integers(1, max_weight, (num_rows, 9)) * (
        rng.random((num_rows, 9)) < 0.3
    )
    queries = rng.integers(1, 4, (12, 9)) * (rng.random((12, 9)) < 0.4)
    rows[0, 0], min_scores = 1, rng.integers(1, 2 * max_weight, 12)
    results = BallTree(to_sparse(rows), 9).search(to_sparse(queries), min_scores, k)
    assert list(zip(*results)) == brute_force_top_k(rows, queries, min_scores, k)


def test_ball_tree_prunes_most_off_topic_leaves():
    rng = np.random.default_rng(0)
    on_topic = np.arange(2_000)[:, None] % 20 == np.arange(400) % 20
    term_mask = on_topic & (rng.random(on_topic.shape) < 0.6)
    rows = rng.integers(1, 10**6, term_mask.shape) * term_mask
    queries = rows[:50] // 10**4
    min_scores = np.ones(50, int)
    tree = BallTree(to_sparse(rows), 400)
    results = tree.search(to_sparse(queries), min_scores, 5)
    assert list(zip(*results)) == brute_force_top_k(rows, queries, min_scores, 5)
    assert tree.leaves_scored < 0.1 * len(queries) * tree.leaf_count


def test_ceil_sqrt_never_rounds_down():
    values = [
        root * root + offset
        for root in (1, 2**26 + 1, 2**31 - 1)
        for offset in (-1, 0, 1)
    ]
    expected = [math.isqrt(value - 1) + 1 if value else 0 for value in values]
    assert ceil_sqrt(np.array(values)).tolist() == expected


def test_saved_sharded_index_serves_queries_in_blocks(tight, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 12)
    monkeypatch.setattr(search, "SHARDS_PER_SCOUT", 2)
    docs = [
        (n * 7 % 1_201, generate_text(n if n % 3 else 0, 5 + n % 3 * 20))
        for n in range(1_200)
    ]
    queries = [(n, generate_text(n, 8)) for n in range(30)]
    LexicalIndex.build(table(tight, DOC_SCHEMA, docs), f"{tmp_path}/index")
    index = LexicalIndex(tight.read.parquet(f"{tmp_path}/index"))
    assert index.shard_count > 30
    assert_ranks(index.search(table(tight, QUERY_SCHEMA, queries), 4), docs, queries, 4)


def test_handles_edge_cases_and_empty_input(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "One"),
        (None, "one"),
        (-4, "ONE!"),
        (20, "a_b-c’d É 7"),
    ]
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one, words"),
        (None, "B é"),
        (30, "absent"),
        (31, "c’d"),
    ]
    docs_df = with_conflicting_columns(table(spark, DOC_SCHEMA, docs)).selectExpr(
        "*", "1 AS term", "2 AS item_id"
    )
    queries_df = with_conflicting_columns(
        table(spark, QUERY_SCHEMA, queries)
    ).selectExpr("*", "3 AS doc_id")
    assert_ranks(rank_documents(docs_df, queries_df), docs, queries, 10)
    assert rank_documents(docs_df.limit(0), queries_df).collect() == []
    assert rank_documents(docs_df, queries_df.limit(0)).collect() == []
    assert (
        rank_documents(docs_df.where("doc_id IN (0, 1, 2)"), queries_df).collect() == []
    )
