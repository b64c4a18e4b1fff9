from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from catchment.llm.negatives import mine_hard_negatives
from catchment.llm.rtree import Probes, RTree
from tests.llm import brute
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted, table

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_search(
    vectors: np.ndarray, labels: np.ndarray, probes: Probes, k: int
) -> list[tuple]:
    results = []
    for probe, scores in enumerate(probes.vectors @ vectors.T):
        eligible = (labels == probes.labels[probe]) == probes.same_label
        eligible[probes.own_row[probe]] = False
        for window, (low, high) in enumerate(
            zip(probes.lows[probe], probes.highs[probe])
        ):
            rows = np.flatnonzero(eligible & (low <= scores) & (scores <= high))
            top_rows = rows[np.argsort(-scores[rows], kind="stable")[:k]]
            results += [(probe, window, row, scores[row]) for row in top_rows]
    return results


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 33, 1_500]),
    st.integers(0, 5),
    st.booleans(),
)
def test_rtree_search_matches_brute_force_including_ties(
    seed, num_rows, num_dims, same_label
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-4, 5, (num_rows, num_dims))
    labels = rng.integers(0, 30, num_rows) // 10
    probe_rows = rng.integers(0, num_rows, 8)
    lows = rng.integers(-20, 20, (8, 3))
    highs = lows + rng.integers(-1, 12, lows.shape)
    probes = Probes(
        vectors[probe_rows], labels[probe_rows], probe_rows, lows, highs, same_label
    )
    results = RTree(vectors, labels).search(probes, 3)
    assert list(zip(*results)) == brute_force_search(vectors, labels, probes, 3)


def test_rtree_prunes_leaves_outside_score_window():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-1_000, 1_000, (20_000, 3))
    labels = rng.integers(0, 10, 20_000)
    probe_rows = np.arange(40)
    highs = np.square(vectors[probe_rows]).sum(axis=1, keepdims=True) // 2
    probes = Probes(
        vectors[probe_rows],
        labels[probe_rows],
        probe_rows,
        highs * 8 // 10,
        highs,
        False,
    )
    tree = RTree(vectors, labels)
    assert list(zip(*tree.search(probes, 5))) == brute_force_search(
        vectors, labels, probes, 5
    )
    assert tree.leaves_scored < 0.25 * len(probe_rows) * tree.leaf_count


def test_matches_brute_force_across_shards_and_blocks_with_duplicate_vectors(tight):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-6, 7, (1_500, 5)) / 8
    labels = rng.integers(0, 4, 1_500)
    vectors[::3], labels[::3] = 0.5, 1
    rows = list(zip(rng.permutation(1_500).tolist(), vectors.tolist(), labels.tolist()))
    is_anchor = expr("vec_id % 6 = 0")
    negatives_df = mine_hard_negatives(
        table(tight, VECTOR_SCHEMA, rows), is_anchor, 3, 3, (70, 95)
    )
    assert collect_sorted(negatives_df) == brute.hard_negatives(
        rows, range(0, 1_500, 6), 3, (70, 95)
    )


def test_score_window_bounds_are_inclusive(spark):
    scores = [
        (0, 1, 0),
        (1, 100, 0),
        (2, -100, 0),
        *((n, n, 1) for n in (101, 100, 80, 79, -90)),
    ]
    rows = [(vec_id, [score / 256], label) for vec_id, score, label in scores]
    negatives_df = mine_hard_negatives(
        table(spark, VECTOR_SCHEMA, rows), expr("vec_id = 0")
    )
    assert collect_sorted(negatives_df) == [
        (0, 1, 1, 100, 100, 100),
        (0, 1, 2, 80, 100, 80),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    nan, inf = float("nan"), float("inf")
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [nan, 1.0],
        [None, 1.0],
        [-inf, 1.0],
        [1.0],
        [1.0, 0.1] * 500,
    ]
    valid_vectors = [[1.0, 0.2], [0.9, 0.3], [-0.001, 1.0]]
    rows = [
        (n, vector, n % 2)
        for n, vector in enumerate([*edge_cases, *valid_vectors] * 2 + valid_vectors)
    ]
    rows += [rows[8], (None, [1.0, 0.2], 0), (-7, [1.0, 0.2], None)]
    overflow_rows = [(90, [1e30, 1.0], 0), (91, [1e30, 1.0], 1)]
    df = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, rows + overflow_rows)
    ).selectExpr("*", "1 AS vector")
    expected = brute.hard_negatives(rows, range(-9, 99))
    assert (
        expected
        and collect_sorted(mine_hard_negatives(df, expr("score = 'mine'"))) == expected
    )
    assert mine_hard_negatives(df.limit(0), lit(True)).collect() == []
    assert mine_hard_negatives(df, lit(False)).collect() == []
