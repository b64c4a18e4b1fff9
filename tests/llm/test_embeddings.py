from __future__ import annotations

import numpy as np

from catchment.llm.binary_codes import BinaryEncoder, tables_needed
from catchment.llm.embeddings import (
    ENCODED_SCHEMA,
    SimilaritySearch,
    find_near_duplicate_vectors,
    find_candidate_block_members,
)
from catchment.llm.rows import map_batches
from tests.llm import brute
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted, table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_pairs_with_cosine(
    rng: np.random.Generator, count: int, cosine
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs of unit vectors with exactly the given cosine similarity."""
    bases = np.linalg.qr(rng.standard_normal((count, 64, 2)))[0]
    a, orthogonal = bases[..., 0], bases[..., 1]
    return a, cosine * a + np.sqrt(1 - cosine**2) * orthogonal


def test_estimates_are_unbiased_and_error_bounds_prune_dissimilar_pairs():
    encoder = BinaryEncoder(64, seed=0)
    rng = np.random.default_rng(0)
    for cosine, candidate_rate in ((0.9, 1), (0.2, 0)):
        codes, factors = encoder.quantise(
            np.vstack(make_pairs_with_cosine(rng, 5_000, cosine))
        )
        left, right = encoder.estimates(codes, factors)
        estimates = (left[:5_000] * right[5_000:]).sum(1)
        assert abs(estimates.mean() - cosine) < 0.005
        assert (
            estimates + encoder.error_bounds(factors, 0.9, 5)[:5_000] >= 0.9
        ).mean() == candidate_rate


def test_fine_lsh_buckets_meet_target_miss_rate_at_threshold():
    encoder = BinaryEncoder(64, seed=0)
    num_tables = tables_needed(0.9, bits=20, miss_rate=0.02)
    pairs = make_pairs_with_cosine(np.random.default_rng(0), 10_000, 0.9)
    a, b = (
        encoder.buckets(encoder.quantise(side)[0], num_tables, 20) for side in pairs
    )
    assert 0.97 < (a == b).any(0).mean() < 0.995


def test_fetches_vectors_only_for_candidate_pairs(spark):
    pairs = make_pairs_with_cosine(
        np.random.default_rng(2), 1_000, np.repeat([0.9, 0.0], [50, 950])[:, None]
    )
    vectors = table(spark, VECTOR_SCHEMA, enumerate(np.vstack(pairs).tolist())).toDF(
        "node", "embedding"
    )
    search = SimilaritySearch(0.9, 5.0, tables=20, bits=4, seed=0)
    index = map_batches(
        vectors, search.encode, f"{vectors.schema.toDDL()}, {ENCODED_SCHEMA}"
    )
    block_members = find_candidate_block_members(
        index.drop("embedding"), search, block_rows=99
    )
    member_ids = [row.node for row in block_members.collect()]
    assert {*range(50), *range(1_000, 1_050)} <= set(member_ids) and len(
        member_ids
    ) < 110


def test_cosine_threshold_is_inclusive(spark):
    rows = enumerate([[1.0, 0, 0, 0], [9.0, 3, 3, 1], [9.0, -3, -3, -1.000001]])
    result = find_near_duplicate_vectors(table(spark, VECTOR_SCHEMA, rows))
    assert collect_sorted(result) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_matches_brute_force_near_threshold_and_in_dense_cluster(tight):
    rng = np.random.default_rng(1)
    pairs = make_pairs_with_cosine(rng, 200, rng.uniform(0.88, 0.92, (200, 1)))
    cluster = pairs[0][0] + rng.normal(0, 0.04, (200, 64))
    vectors = np.vstack(
        [*pairs, cluster, np.tile(cluster[0], (300, 1)), 1e3 * cluster[:5]]
    )
    df = table(tight, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    result = find_near_duplicate_vectors(df, bucket_rows=50)
    assert collect_sorted(result) == brute.cosine_groups(vectors, 0.9)


def test_invalid_vectors_have_no_matches(spark):
    nan, inf = float("nan"), float("inf")
    unmatched = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2 + [
        [1.0, 1.0, 0.0]
    ]
    near_duplicates = [[1e300, 1e300], [1e-300, 1e-300], [1.0, 1.1]]
    rows = [
        *enumerate(unmatched + near_duplicates),
        (15, [1.0, 1.1]),
        (None, [1.0, 1.1]),
    ]
    vectors = with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    assert collect_sorted(find_near_duplicate_vectors(vectors)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(13)),
        *((vec_id, 2, 13, vec_id == 13) for vec_id in (13, 14, 15)),
    ]
    assert find_near_duplicate_vectors(vectors.limit(0)).collect() == []
