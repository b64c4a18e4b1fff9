"""SimHash near-duplicate detection with exact search in a vantage-point tree.

Each node splits its fingerprints at a radius around a vantage point. By the triangle inequality,
two fingerprints at Hamming distance ``d`` differ by at most ``d`` in their distance to that point.
Extending the inner branch ``d`` bits past the split therefore puts every close pair entirely in
one branch, so branches never need to be compared. Spark builds the top of the tree until each
overlapping shard fits in a task, and each task builds the rest locally.

Overlap compounds with depth, so large inputs use a forest of shallow trees. Close fingerprints
match on at least one of ``d + 1`` bit blocks, and each block hash-partitions them into trees by its
value. Each fingerprint is thus in ``d + 1`` trees, regardless of the total number of trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from catchment.kernels.arrays import run_starts
from catchment.llm.components import spanning_links, with_component_ids
from catchment.llm.rows import batch_udf
from catchment.llm.scratch import materialize, scratch_folder
from catchment.llm.shingles import shingle_hashes
from catchment.llm.words import SEED
from catchment.session import TILE_ROWS, broadcast_if_small, task_count
from catchment.sources.workspace import write_scratch

_VANTAGE_CANDIDATES = 4
# Split only if the larger branch holds at most this fraction of the fingerprints.
_MAX_SPLIT_RATIO = 0.85
# Root shards fill this fraction of a tile on average, so only skewed ones exceed capacity.
_ROOT_FILL_FACTOR = 0.8
_LEAF_SIZE = 512
_CELLS_PER_BATCH = 2**21
# Summing hashes under this mask counts the votes for four bit positions at once.
_EVERY_SIXTEENTH_BIT = 0x0001_0001_0001_0001


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents whose fingerprints differ by at most ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (a 64-bit bigint) and ``component_id`` (the minimum id in
    the connected component) for every input row; other columns are ignored. Null and blank texts
    get fingerprint 0 and are linked as usual. Duplicate rows are preserved, and a null id is never
    chosen as the minimum. Fingerprints are deduplicated before the search. Empty input returns an
    empty DataFrame. Texts are never truncated, and hashing one takes about fifteen times its size
    in memory.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "A shingle has one word at least, and a distance is not negative."
        )
    kernel = partial(fingerprints, shingle_words=shingle_words)
    fingerprint_col = batch_udf(docs.sparkSession, kernel, "bigint")(
        expr("binary(coalesce(text, ''))")
    )
    members = materialize(docs.select("doc_id", fingerprint_col.alias("node")))
    links = find_near_duplicate_links(
        members.selectExpr("node AS fingerprint"), max_distance
    )
    return with_component_ids(members, links, "doc_id").selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bitwise majority of its XXH64 shingle hashes, A-Z lowercased."""
    lowercased = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    votes = np.zeros((len(texts), 64), np.int64)
    shingle_counts = np.zeros((len(texts), 1), np.int64)
    for text_indices, hashes in shingle_hashes(lowercased, shingle_words):
        starts = np.flatnonzero(run_starts(text_indices))
        unique_indices = text_indices[starts]
        shingle_counts[unique_indices, 0] += np.diff(starts, append=len(text_indices))
        for bit in range(16):
            counts = np.add.reduceat(hashes >> bit & _EVERY_SIXTEENTH_BIT, starts)
            votes[unique_indices, bit::16] += counts.view(np.uint16).reshape(-1, 4)
    return pa.array(
        np.packbits(2 * votes > shingle_counts, bitorder="little").view(np.int64)
    )


def find_near_duplicate_links(
    fingerprint_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the components of all close ``fingerprint`` pairs.

    Every pair is found, but each shard emits at most one edge per fingerprint.
    """

    def find_shard_links(shard: pa.Table) -> pa.Table:
        link_batches = [np.empty((2, 0), np.int64)]
        buffered_cells = 0
        for pairs in find_close_pairs(shard["fingerprint"].to_numpy(), max_distance):
            link_batches.append(pairs)
            buffered_cells += pairs.size
            if buffered_cells > _CELLS_PER_BATCH:
                link_batches = [spanning_links(np.hstack(link_batches))]
                buffered_cells = 0
        return pa.table(dict(zip("ab", spanning_links(np.hstack(link_batches)))))

    with scratch_folder(fingerprint_df.sparkSession) as folder:
        shards, num_shards = build_overlapping_shards(
            fingerprint_df, max_distance, folder
        )
        num_partitions = min(
            num_shards, max(task_count(fingerprint_df.sparkSession), num_shards // 16)
        )
        by_shard = shards.repartition(num_partitions, "shard").groupBy("shard")
        return materialize(
            by_shard.applyInArrow(find_shard_links, "a bigint, b bigint")
        )


def build_overlapping_shards(
    fingerprint_df: DataFrame, max_distance: int, folder: str
) -> tuple[DataFrame, int]:
    """Return distinct fingerprints by ``shard``, stored in a new folder, and the shard count.

    Trees are built level by level from fingerprint counts, until every shard either fits in a
    tile or is too tightly clustered to split. Only shards that are split are rewritten.
    """
    capacity = TILE_ROWS.of(fingerprint_df.sparkSession)
    distinct_df = materialize(
        fingerprint_df.select("fingerprint").distinct(), f"{folder}/distinct"
    )
    leaf_shards = []
    max_shard_size = distinct_df.count()
    level, num_shards = _assign_root_shards(
        distinct_df, max_shard_size, max_distance, capacity
    )
    while max_shard_size > capacity:
        splits, metrics = write_scratch(
            _find_best_splits(level, max_distance, capacity),
            largest="coalesce(max(larger), 0)",
        )
        if not metrics["rows"]:
            break
        num_shards = num_shards + metrics["rows"]
        max_shard_size = metrics["largest"]
        with_splits = level.join(
            broadcast_if_small(splits, metrics["rows"]), "shard", "left"
        )
        leaf_shards.append(
            with_splits.where("vantage IS NULL").select("shard", "fingerprint")
        )
        level = materialize(
            with_splits.selectExpr("*", "explode(array('inner', 'outer')) AS branch")
            .withColumn("beyond", expr("bit_count(fingerprint ^ vantage) - radius"))
            .where(f"if(branch = 'inner', beyond < {max_distance}, beyond >= 0)")
            .selectExpr("xxhash64(shard, branch) AS shard", "fingerprint"),
            f"{folder}/level-{len(leaf_shards)}",
        )
    return reduce(DataFrame.union, leaf_shards, level), num_shards


def _assign_root_shards(
    fingerprint_df: DataFrame, rows: int, max_distance: int, capacity: int
) -> tuple[DataFrame, int]:
    """Return each fingerprint with the root ``shard`` of each of its trees, and the tree count."""
    if rows <= capacity:
        return fingerprint_df.selectExpr("0L AS shard", "fingerprint"), 1
    num_blocks = max_distance + 1
    trees_per_block = math.ceil(rows / (_ROOT_FILL_FACTOR * capacity))
    masks = (
        sum(1 << bit for bit in range(block, 63, num_blocks))
        for block in range(num_blocks)
    )
    root_exprs = (
        f"{block * trees_per_block} + pmod(xxhash64(fingerprint & {mask}L), {trees_per_block})"
        for block, mask in enumerate(masks)
    )
    assigned = fingerprint_df.selectExpr(
        f"explode(array({', '.join(root_exprs)})) AS shard", "fingerprint"
    )
    return assigned, num_blocks * trees_per_block


def _find_best_splits(level: DataFrame, max_distance: int, capacity: int) -> DataFrame:
    """Find the vantage point and radius that minimize each oversized shard's larger branch."""
    candidates_sql = ", ".join(
        f"xxhash64(shard, {n})" for n in range(_VANTAGE_CANDIDATES)
    )
    size_template = "sum(count) OVER (PARTITION BY shard, vantage ORDER BY radius RANGE BETWEEN {} AND {})"
    inner_size_sql = size_template.format(
        "UNBOUNDED PRECEDING", f"{max(max_distance - 1, 0)} FOLLOWING"
    )
    outer_size_sql = size_template.format("CURRENT ROW", "UNBOUNDED FOLLOWING")
    return (
        level.selectExpr("*", f"explode(array({candidates_sql})) AS vantage")
        .groupBy("shard", "vantage", expr("bit_count(fingerprint ^ vantage) AS radius"))
        .count()
        .repartition("shard")
        .selectExpr("*", f"greatest({inner_size_sql}, {outer_size_sql}) AS larger")
        .groupBy("shard")
        .agg(
            expr("min(struct(larger, vantage, radius)) AS best"),
            expr(f"sum(count) / {_VANTAGE_CANDIDATES} AS size"),
        )
        .where(f"size > {capacity} AND best.larger <= {_MAX_SPLIT_RATIO} * size")
        .select("shard", "best.*")
    )


def find_close_pairs(simhashes: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield batches of all pairs of distinct fingerprints within the distance. Pairs may repeat."""
    rng = np.random.default_rng(SEED)
    stack = [simhashes.view(np.uint64)]
    while stack:
        node = stack.pop()
        if len(node) > _LEAF_SIZE:
            vantages = rng.integers(2**64, size=_VANTAGE_CANDIDATES, dtype=np.uint64)
            splits = (_cut(node, vantage, max_distance) for vantage in vantages)
            # In a tight cluster, the branches overlap enough to hold more pairs than their parent.
            useful_splits = (
                split
                for split in splits
                if np.hypot(*map(len, split)) < 0.95 * len(node)
            )
            if split := next(useful_splits, None):
                stack += split
                continue
        yield from _compare_all(node, max_distance)


def _cut(node: np.ndarray, vantage: np.uint64, max_distance: int) -> list[np.ndarray]:
    distance = np.bitwise_count(node ^ vantage)
    radius = round(distance.mean() - (max_distance - 1) / 2)
    return [node[distance < radius + max_distance], node[distance >= radius]]


def _compare_all(leaf: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    batch_size = _CELLS_PER_BATCH // (len(leaf) + 1) + 1
    for start in range(0, len(leaf), batch_size):
        remaining = leaf[start:]
        is_close = (
            np.bitwise_count(remaining[:batch_size, None] ^ remaining) <= max_distance
        )
        a, b = np.divmod(np.flatnonzero(is_close), len(remaining))
        yield np.stack([remaining[a[a < b]], remaining[b[a < b]]]).view(np.int64)
