from __future__ import annotations

import numpy as np
import pytest

from catchment.llm import simhash
from catchment.llm.simhash import (
    find_near_duplicate_links,
    find_close_pairs,
    find_near_duplicates,
    build_overlapping_shards,
)
from tests.llm import brute
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, table


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate random fingerprints, their near neighbours and one dense cluster, about a third each."""
    rng = np.random.default_rng(1)
    base = rng.integers(2**64, size=count // 3, dtype=np.uint64)

    def flip_random_bits(
        centres: np.ndarray, num_bits: int, num_flips: int
    ) -> np.ndarray:
        masks = np.uint64(1) << rng.integers(
            num_bits, size=(num_flips, len(base)), dtype=np.uint64
        )
        return centres ^ np.bitwise_xor.reduce(masks)

    return np.unique(
        [base, flip_random_bits(base, 64, 2), flip_random_bits(base[0], 24, 4)]
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 7])
def test_finds_all_pairs_within_hamming_distance(distance, monkeypatch):
    monkeypatch.setattr(simhash, "_LEAF_SIZE", 16)
    fingerprints = make_clustered_fingerprints(900)
    pair_indices = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance, 1)
    )
    actual = np.sort(
        np.hstack(list(find_close_pairs(fingerprints, distance))).view(np.uint64),
        axis=0,
    )
    assert set(zip(*actual.tolist())) == set(
        map(tuple, fingerprints[pair_indices].tolist())
    )


def test_shards_are_bounded_and_preserve_connected_components(tight, tmp_path):
    fingerprints = make_clustered_fingerprints(2_100).view(np.int64).tolist()
    df = table(
        tight,
        "fingerprint bigint",
        [(value,) for value in fingerprints + fingerprints[:1] * 900],
    )
    sizes = (
        build_overlapping_shards(df, 2, str(tmp_path))[0]
        .groupBy("shard")
        .count()
        .collect()
    )
    assert len(sizes) > 4 and max(row["count"] for row in sizes) <= 600
    expected = brute.hamming_groups({value: value % 2**64 for value in fingerprints}, 2)
    assert (
        brute.connected_components(
            fingerprints, find_near_duplicate_links(df, 2).collect()
        )
        == expected
    )


def test_skewed_block_key_is_split_into_overlapping_shards(tight, tmp_path):
    first_block_mask = sum(1 << bit for bit in range(0, 64, 3))
    fingerprints = (
        np.unique(make_clustered_fingerprints(2_100) | np.uint64(first_block_mask))
        .view(np.int64)
        .tolist()
    )
    df = table(tight, "fingerprint bigint", [(value,) for value in fingerprints])
    shards_df, _ = build_overlapping_shards(df, 2, str(tmp_path))
    sizes = shards_df.groupBy("shard").count().toArrow()["count"]
    assert np.sum(sizes) > 3 * len(fingerprints) and np.max(sizes) <= 600
    expected = brute.hamming_groups({value: value % 2**64 for value in fingerprints}, 2)
    assert (
        brute.connected_components(
            fingerprints, find_near_duplicate_links(df, 2).collect()
        )
        == expected
    )


@pytest.mark.parametrize("count", [2_400, 48_000])
def test_replication_factor_is_three_regardless_of_input_size(tight, tmp_path, count):
    df = tight.range(count).selectExpr("xxhash64(id) AS fingerprint")
    assert build_overlapping_shards(df, 2, str(tmp_path))[0].count() == 3 * count


def test_fingerprints_and_groups_match_brute_force(spark):
    article = generate_text(1, 2_000)
    texts = [
        *EDGE_CASE_TEXTS,
        article,
        article.upper(),
        article + " more",
        generate_text(2, 2_000),
    ]
    result_df = find_near_duplicates(with_conflicting_columns(documents(spark, texts)))
    fingerprints = {doc_id: brute.simhash(text) for doc_id, text in enumerate(texts)}
    groups = brute.hamming_groups(fingerprints, 2)
    assert [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in collect_sorted(result_df)
    ] == [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in fingerprints]
    assert list(groups.values())[-4:] == [9, 9, 9, 12]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = table(
        spark, DOC_SCHEMA, [(7, "a b"), (7, "a b"), (None, "a b"), (None, "alone")]
    )
    assert collect_sorted(find_near_duplicates(docs_df).drop("fingerprint")) == [
        (7, 7),
        (7, 7),
        (None, 7),
        (None, None),
    ]
    assert find_near_duplicates(docs_df.limit(0)).collect() == []
