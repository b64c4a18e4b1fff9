"""Find near-duplicate vectors using randomised binary codes with stored correction factors.

Codes are bucketed in several LSH tables; the numbers of buckets and tables grow with the data. A
pair is assigned to the first table in which it shares a bucket, and is a *candidate* if the
confidence bound of its estimated cosine similarity reaches the threshold. Only the vectors of
candidate pairs are then joined to their bucket and compared exactly, so no pair below the
threshold is ever linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from catchment.kernels.arrays import list_array, matrix
from catchment.llm.binary_codes import BinaryEncoder, tables_needed
from catchment.llm.components import spanning_links, with_component_ids
from catchment.llm.rows import map_batches, deduplicate_by_id
from catchment.llm.scratch import materialize, scratch_folder
from catchment.llm.words import to_binary_array, flatten_bytes
from catchment.operators.joins import lookup_join
from catchment.session import broadcast_if_small
from catchment.sources.workspace import write_scratch

ENCODED_SCHEMA = "length int, code binary, first_factor float, second_factor float, buckets array<bigint>"

_IS_VALID_EMBEDDING = """forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
    AND exists(embedding, x -> x != 0)"""
_FACTOR_COLUMNS = ("first_factor", "second_factor")
_BLOCK_KEYS = ("table", "bucket", "length", "low", "high")
_BLOCK_MEMBER_COLUMNS = (*_BLOCK_KEYS, "part", "node")
_LINKS_SCHEMA = "node bigint, root bigint, partners bigint"
_CELLS_PER_BATCH = 2**20


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    confidence: float = 5.0,
    bucket_rows: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Link and cluster rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the minimum id in the connected component) and ``kept`` (whether the row has that id). A pair
    exactly at the threshold shares no bucket with probability ``miss_rate``, or is pruned if its
    estimate is off by ``confidence`` standard deviations; more similar pairs are missed far less
    often. Exact duplicates are searched once, and buckets larger than twice ``bucket_rows`` are
    split across tasks.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked;
    nor are vectors of different lengths. Rows with a null id are dropped, and the rest are
    deduplicated by id. Other columns are ignored. Empty input gives empty output.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate lie between 0 and 1.")
    deduplicated = deduplicate_by_id(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding"), "vec_id"
    )
    with scratch_folder(vectors.sparkSession) as scratch_dir:
        agg_exprs = expr("min(vec_id) AS node"), expr("count(*) AS copies")
        distinct_vectors = (
            deduplicated.where(_IS_VALID_EMBEDDING).groupBy("embedding").agg(*agg_exprs)
        )
        distinct_vectors = materialize(distinct_vectors, f"{scratch_dir}/distinct")
        num_bits = max(
            2, math.ceil(math.log2(distinct_vectors.count() / bucket_rows + 1))
        )
        num_tables = tables_needed(threshold, num_bits, miss_rate)
        search = SimilaritySearch(threshold, confidence, num_tables, num_bits, seed)

        index = map_batches(
            distinct_vectors,
            search.encode,
            f"{distinct_vectors.schema.toDDL()}, {ENCODED_SCHEMA}",
        )
        index = materialize(index, f"{scratch_dir}/index")
        candidates = materialize(
            find_candidate_block_members(index, search, 2 * bucket_rows),
            f"{scratch_dir}/open",
        )
        blocks = candidates.join(index.drop("length", "buckets"), "node").groupBy(
            *_BLOCK_KEYS
        )
        edges = materialize(
            blocks.applyInArrow(lambda block: search.link(block), _LINKS_SCHEMA)
        )
        members = lookup_join(deduplicated, distinct_vectors, ["embedding"]).selectExpr(
            "vec_id",
            "coalesce(node, vec_id) AS node",
            "coalesce(copies, 1) - 1 AS twins",
        )
        members = materialize(members)

    link_counts = edges.groupBy("node").agg(expr("sum(partners) AS partners"))
    clustered = with_component_ids(
        members, edges.selectExpr("node AS a", "root AS b"), "vec_id"
    )
    return lookup_join(clustered, link_counts, ["node"]).selectExpr(
        "vec_id",
        "twins + coalesce(partners, 0) AS n_links",
        "component_id",
        "vec_id = component_id AS kept",
    )


def find_candidate_block_members(
    index: DataFrame, search: SimilaritySearch, block_rows: int
) -> DataFrame:
    """Return each block's nodes that are in a candidate pair, reading codes but no vectors."""
    blocks = _blocks(index, block_rows)
    schema = blocks.select(*_BLOCK_MEMBER_COLUMNS).schema
    return blocks.groupBy(*_BLOCK_KEYS).applyInArrow(
        lambda block: search.screen(block), schema
    )


def _blocks(index: DataFrame, block_rows: int) -> DataFrame:
    """Assign codes to their buckets, salting skewed buckets into parts compared pairwise."""
    bucket_keys = ["table", "bucket", "length"]
    entries = index.selectExpr(
        "node",
        "length",
        "code",
        *_FACTOR_COLUMNS,
        "posexplode(buckets) AS (`table`, bucket)",
    )
    num_parts = expr(f"ceil(count(*) / {block_rows}) AS parts")
    skewed_buckets, metrics = write_scratch(
        entries.groupBy(bucket_keys).agg(num_parts).where("parts > 1")
    )
    return (
        entries.join(
            broadcast_if_small(skewed_buckets, metrics["rows"]), bucket_keys, "left"
        )
        .fillna(1, "parts")
        .selectExpr("*", "pmod(xxhash64(node), parts) AS part")
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS other")
        .selectExpr("*", "least(part, other) AS low", "greatest(part, other) AS high")
        .drop("parts", "other")
    )


@dataclass(frozen=True)
class SimilaritySearch:
    """Executor-side search steps, each run on a batch of vectors or one block of a bucket."""

    threshold: float
    confidence: float
    tables: int
    bits: int
    seed: int
    _coders: dict[int, BinaryEncoder] = field(default_factory=dict)

    def _coder(self, length: int) -> BinaryEncoder:
        return self._coders.setdefault(length, BinaryEncoder(length, self.seed))

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Add each vector's length, binary code, correction factors and bucket in every table."""
        lengths = batch["embedding"].value_lengths().to_numpy()
        length_groups = (
            batch.filter(lengths == length) for length in np.unique(lengths)
        )
        return pa.concat_batches([self._encode_alike(group) for group in length_groups])

    def _encode_alike(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors, squared_norms = _to_scaled_vectors(batch["embedding"])
        encoder = self._coder(vectors.shape[1])
        codes, factors = encoder.quantise(vectors / np.sqrt(squared_norms)[:, None])
        buckets = encoder.buckets(codes, self.tables, self.bits).T.ravel()
        new_columns = {
            "length": batch["embedding"].value_lengths(),
            "code": to_binary_array(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            ),
            **dict(zip(_FACTOR_COLUMNS, factors.T)),
            "buckets": list_array(np.full(len(codes), self.tables), pa.array(buckets)),
        }
        return pa.record_batch(
            dict(zip(batch.schema.names, batch.columns)) | new_columns
        )

    def screen(self, block: pa.Table) -> pa.Table:
        block, is_candidate = block.sort_by("node"), np.zeros(len(block), bool)
        for pairs in self._open_pairs(block):
            is_candidate[pairs] = True
        return block.filter(is_candidate).select(_BLOCK_MEMBER_COLUMNS)

    def link(self, block: pa.Table) -> pa.Table:
        """Return the component root and number of new links for each linked vector in a block."""
        block = block.sort_by("node")
        nodes, row_counts = matrix(block, ("node", "copies"))
        vectors, squared_norms = _to_scaled_vectors(block["embedding"].combine_chunks())
        link_counts = np.zeros(len(nodes), np.int64)
        forest = np.empty((2, 0), np.int64)
        for pairs in self._open_pairs(block):
            cosines = _inner_products(vectors, pairs) / np.sqrt(
                squared_norms[pairs].prod(0)
            )
            pairs = pairs[:, cosines >= self.threshold]
            np.add.at(link_counts, pairs.ravel(), row_counts[pairs[::-1]].ravel())
            forest = spanning_links(np.hstack([forest, pairs]))
        members, roots = forest
        return pa.table(
            {
                "node": nodes[members],
                "root": nodes[roots],
                "partners": link_counts[members],
            }
        )

    def _open_pairs(self, block: pa.Table) -> Iterator[np.ndarray]:
        table, _, length, low, high = (block[name][0].as_py() for name in _BLOCK_KEYS)
        encoder = self._coder(length)
        part_ids = block["part"].to_numpy()
        codes = flatten_bytes(block["code"].combine_chunks())[0].reshape(len(block), -1)
        factors = matrix(block, _FACTOR_COLUMNS).T
        left, right = encoder.estimates(codes, factors)
        cutoffs = self.threshold - encoder.error_bounds(
            factors, self.threshold, self.confidence
        )
        earlier_tables = encoder.buckets(codes, table, self.bits)
        chunk_size = min(256, _CELLS_PER_BATCH // len(block) + 1)
        for start in range(0, len(block), chunk_size):
            chunk = slice(start, start + chunk_size)
            is_candidate = left[chunk] @ right[start:].T >= cutoffs[chunk, None]
            pairs = (
                np.stack(np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1]))
                + start
            )
            pairs = pairs[
                :, np.less(*pairs) & (np.not_equal(*part_ids[pairs]) == (low != high))
            ]
            for bucket_ids in earlier_tables:
                pairs = pairs[:, np.not_equal(*bucket_ids[pairs])]
            if pairs.size:
                yield pairs


def _to_scaled_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embeddings as rescaled float64 vectors, along with their squared norms."""
    vectors = (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )
    # Scaling by a power of two is exact, and keeps the squared norms from overflowing.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(1, keepdims=True))[1])
    return vectors, np.einsum("ij,ij->i", vectors, vectors)


def _inner_products(vectors: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        pairs, pairs.size * vectors.shape[1] // _CELLS_PER_BATCH + 1, axis=1
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", vectors[a], vectors[b]) for a, b in chunks]
    )
