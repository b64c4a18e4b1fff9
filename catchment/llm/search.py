"""Exact top-k lexical search with integer BM25 scores.

A sharded inverted index is built in one pass, without shuffling the texts. Each document is then a
sparse vector of term impacts, each query is a sparse vector of term weights, and the score is their
inner product. Each shard is cogrouped with one block of queries at a time, filtered to the postings
for that block's terms, and searched with a ball tree. A sample of shards is searched first, and
each query's k-th score there becomes its initial pruning threshold for the remaining shards.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from catchment.kernels.arrays import list_array
from catchment.llm.ball_tree import BallTree, SparseRows
from catchment.llm.rows import SAFE_TEXT, select_id_and_text, limit_batch_size
from catchment.llm.scratch import materialize, scratch_folder
from catchment.llm.words import (
    to_binary_array,
    flatten_bytes,
    lengths_to_segment_ids,
    split_words,
)
from catchment.operators.ranking import require_positive_count, top_k
from catchment.session import broadcast_if_small, task_count
from catchment.sources.workspace import checkpoint_observing

QUERIES_PER_BLOCK = 1_024
# Sample one in this many shards to search first, if there are at least this many per core.
SHARDS_PER_SCOUT = 12

# A term is a run of any characters except ASCII control characters, spaces and punctuation.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_COGROUP_KEYS = ("shard", "block")
_POSTINGS_SCHEMA = "shard bigint, term string, places array<int>, counts array<int>, doc_ids array<bigint>"


@dataclass(frozen=True)
class Bm25Params:
    """Fixed-point BM25 parameters: k1 in tenths and b in hundredths."""

    k1_tenths: int = 8
    b_percent: int = 90

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return term impacts in millionths, given term frequencies and ``relative_lengths``."""
        return 1_000_000_000 * counts // (1_000 * counts + self.k1_tenths * lengths)

    def relative_lengths(
        self, lengths: list[int], documents: int, terms: int
    ) -> np.ndarray:
        """Return each document's length norm: a percentage of the mean length, damped by b."""
        b = self.b_percent
        return np.array(
            [100 - b + b * length * documents // terms for length in lengths]
        )


class LexicalIndex:
    """An inverted index with roughly one batch of texts per shard.

    Each row is the posting list of a ``term`` in a ``shard``: ``places`` holds shard-local document
    indices and ``counts`` holds term frequencies. The row with a null term is the shard's metadata,
    with its ``doc_ids`` in ascending order and the document lengths in ``counts``.
    """

    def __init__(self, postings: DataFrame):
        self._postings = postings.where("term IS NOT NULL")
        self._shards = postings.where("term IS NULL")
        self.shard_count, self.documents, self.terms = self._shards.selectExpr(
            "count(*)",
            "coalesce(sum(size(array_remove(counts, 0))), 0)",
            "coalesce(sum(aggregate(counts, 0L, (total, count) -> total + count)), 0)",
        ).first()

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, queries: DataFrame | None = None
    ) -> LexicalIndex:
        """Build an index at a new path. Reload it with ``LexicalIndex(spark.read.parquet(path))``.
        If ``queries`` is given, only the postings for their terms are kept."""
        limit_batch_size(docs.sparkSession)
        postings = select_id_and_text(docs).mapInArrow(
            _invert_batches, _POSTINGS_SCHEMA
        )
        if queries is not None:
            query_terms = _query_terms(queries).selectExpr(
                "explode(array(term, NULL)) AS wanted"
            )
            query_terms, metrics = checkpoint_observing(query_terms.distinct())
            query_terms = broadcast_if_small(query_terms, metrics["rows"])
            postings = postings.join(query_terms, expr("term <=> wanted"), "left_semi")
        return cls(materialize(postings, path))

    def search(
        self, queries: DataFrame, k: int = 10, scoring: Bm25Params = Bm25Params()
    ) -> DataFrame:
        """Return each query's top k, materialized as ``item_id``, ``rank``, ``doc_id``, ``score``."""
        require_positive_count(k)
        weighted_queries, metrics = checkpoint_observing(
            self._weighted(queries), terms="coalesce(sum(size(terms)), 0)"
        )
        num_blocks = metrics["rows"] // QUERIES_PER_BLOCK + 1
        weighted_queries = weighted_queries.selectExpr(
            "*", f"int(pmod(xxhash64(item_id), {num_blocks})) AS block"
        )
        maybe_broadcast = partial(broadcast_if_small, rows=metrics["terms"])
        block_terms = weighted_queries.selectExpr(
            "block", "explode(terms.term) AS term"
        ).distinct()
        shards = self._shards.selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
        )
        postings = self._postings.join(
            maybe_broadcast(block_terms), "term"
        ).unionByName(shards)
        kernel = partial(
            search_shard,
            k=k,
            scoring=scoring,
            documents=self.documents,
            terms=self.terms,
        )
        schema = (
            StructType([weighted_queries.schema["item_id"]])
            .add("doc_id", "long")
            .add("score", "long")
        )
        num_partitions = max(
            task_count(queries.sparkSession), self.shard_count * num_blocks // 64
        )

        def find_hits(shard_filter: str, query_df: DataFrame) -> DataFrame:
            shard_queries = (
                shards.where(shard_filter)
                .select("shard", "block")
                .join(maybe_broadcast(query_df), "block")
            )
            left, right = (
                side.toDF(*side.columns)
                .repartition(num_partitions, *_COGROUP_KEYS)
                .groupBy(*_COGROUP_KEYS)
                for side in (postings.where(shard_filter), shard_queries)
            )
            return left.cogroup(right).applyInArrow(
                lambda shard, query_block: kernel(shard, query_block), schema
            )

        def select_top_hits(hits: DataFrame) -> DataFrame:
            ranked = top_k(
                hits, ["item_id"], ["score DESC", "doc_id NULLS LAST"], k, "rank"
            )
            return materialize(ranked.select("item_id", "rank", "doc_id", "score"))

        initial_queries = weighted_queries.selectExpr("*", "1L AS floor")
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        if self.shard_count < SHARDS_PER_SCOUT * num_cores:
            return select_top_hits(find_hits("true", initial_queries))
        is_sampled = f"pmod(xxhash64(shard), {SHARDS_PER_SCOUT}) = 0"
        sample_hits = select_top_hits(find_hits(is_sampled, initial_queries))
        kth_scores = sample_hits.where(f"rank = {k}").selectExpr(
            "item_id AS scouted", "score"
        )
        thresholded_queries = weighted_queries.join(
            kth_scores, expr("item_id <=> scouted"), "left"
        ).selectExpr(*weighted_queries.columns, "coalesce(score, 1) AS floor")
        return select_top_hits(
            find_hits(f"NOT ({is_sampled})", thresholded_queries).unionByName(
                sample_hits.drop("rank")
            )
        )

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return each query's ``terms`` found in the corpus, with IDF weights in thousandths."""
        idf_sql = (
            f"floor(1000 * ln({2 * self.documents + 2}D / (2 * sum(size(places)) + 1)))"
        )
        weights = self._postings.groupBy("term").agg(expr(f"{idf_sql} AS weight"))
        return (
            _query_terms(queries)
            .join(weights, "term")
            .groupBy("item_id")
            .agg(expr("collect_set(struct(term, weight)) AS terms"))
        )


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, scoring: Bm25Params = Bm25Params()
) -> DataFrame:
    """Return the top k documents with a positive score for each query (``item_id``, ``text``).

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased.
    Query terms are deduplicated. The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and
    ``score``. Ties are broken by ascending ``doc_id``, nulls last.

    Null or empty text has no terms: such documents are excluded from the document count, and such
    queries return no hits. An empty corpus also returns no hits. Documents are not deduplicated,
    so a duplicate row may appear twice. Query rows that share an ``item_id``, including null, form
    one query. Other columns are ignored. Texts are never truncated, and indexing one takes about
    twenty times its size in task memory.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        return LexicalIndex.build(docs, f"{scratch}/index", queries).search(
            queries, k, scoring
        )


def _query_terms(queries: DataFrame) -> DataFrame:
    lowercase_sql = f"translate({SAFE_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    terms_sql = (
        f"array_distinct(regexp_extract_all({lowercase_sql}, r'{_TERM_PATTERN}', 0))"
    )
    return queries.selectExpr("item_id", f"explode({terms_sql}) AS term")


def _invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_shard = TaskContext.get().partitionId() << 32
    for shard, batch in enumerate(batches, first_shard):
        yield build_postings(batch, shard)


def build_postings(docs: pa.RecordBatch, shard: int) -> pa.RecordBatch:
    """Build one shard's posting lists, followed by the metadata row that lists its documents."""
    docs = docs.sort_by("doc_id")
    data, offsets = flatten_bytes(docs["text"])
    normalized = np.frombuffer(bytearray(data).translate(_TERM_BYTES), np.uint8)
    words, lengths = split_words(to_binary_array(normalized, offsets).view(pa.string()))
    encoded = words.dictionary_encode()
    occurrences = encoded.indices.to_numpy().astype(np.int64) * len(
        docs
    ) + lengths_to_segment_ids(lengths)
    pairs, counts = np.unique(occurrences, return_counts=True)
    term_ids, doc_indices = np.divmod(pairs, len(docs))
    doc_freqs = np.bincount(term_ids)
    return pa.record_batch(
        {
            "shard": np.full(len(doc_freqs) + 1, shard),
            "term": pa.concat_arrays([encoded.dictionary, pa.nulls(1, pa.string())]),
            "places": list_array(
                np.append(doc_freqs, 0), pa.array(doc_indices, pa.int32())
            ),
            "counts": list_array(
                np.append(doc_freqs, len(docs)),
                pa.array(np.append(counts, lengths), pa.int32()),
            ),
            "doc_ids": list_array(np.append(0 * doc_freqs, len(docs)), docs["doc_id"]),
        }
    )


def search_shard(
    shard: pa.Table,
    queries: pa.Table,
    k: int,
    scoring: Bm25Params,
    documents: int,
    terms: int,
) -> pa.Table:
    """Return each query's top k documents in one shard, with ``floor`` as the minimum score."""
    (metadata,) = shard.filter(shard["term"].is_null()).to_pylist()
    postings = shard.filter(shard["term"].is_valid())
    query_indices, hit_indices, scores = np.empty((3, 0), np.int64)
    if len(postings) and len(queries):
        doc_indices, counts = (
            pc.list_flatten(postings[name]).to_numpy().astype(np.int64)
            for name in ("places", "counts")
        )
        lengths = scoring.relative_lengths(metadata["counts"], documents, terms)
        term_ids = pc.list_parent_indices(postings["places"]).to_numpy()
        doc_vectors = SparseRows(
            len(lengths),
            doc_indices,
            term_ids,
            scoring.impacts(counts, lengths[doc_indices]),
        )
        tree = BallTree(doc_vectors, len(postings))
        query_vectors = _query_vectors(queries, postings["term"])
        query_indices, hit_indices, scores = tree.search(
            query_vectors, queries["floor"].to_numpy(), k
        )
    doc_ids = pa.array(metadata["doc_ids"], pa.int64()).take(hit_indices)
    return pa.table(
        {
            "item_id": queries["item_id"].take(query_indices),
            "doc_id": doc_ids,
            "score": scores,
        }
    )


def _query_vectors(queries: pa.Table, vocabulary: pa.ChunkedArray) -> SparseRows:
    term_lists = queries["terms"].combine_chunks()
    terms, weights = term_lists.flatten().flatten()
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    query_indices = pc.list_parent_indices(term_lists).to_numpy()
    return SparseRows(len(queries), query_indices, term_ids, weights.to_numpy()).take(
        term_ids >= 0
    )
