"""Latent semantic analysis: a distributed randomised SVD over all passages in a corpus.

Texts are given as ``terms``, a 32-bit hash per word. Each term maps to a matrix column, its *slot*
(hash bucket), which rare terms share. Each row is a passage with a fixed number of words,
weighted by TF-IDF. The SVD takes two passes (Halko, Martinsson and Tropp, 2011): a random
projection finds the dominant subspace, and a second pass computes the covariance within it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from catchment.kernels.arrays import expand_ranges, list_array, run_starts
from catchment.llm.rows import limit_batch_size, release_memory
from catchment.llm.words import (
    to_binary_array,
    flatten_bytes,
    hash_words,
    lengths_to_offsets,
    split_normalized_words,
)

PASSAGE_WORDS = 16
TERM_BYTES = 4
# Cap term frequency so that one repeated word cannot dominate a passage.
_MAX_REPEATS = 2
_OVERSAMPLING = 8
_PASSAGES_PER_BATCH = 1_024
_CELLS_PER_ROW = 2**15
# Min and max passages per task, chosen to amortise the cost of each task returning a full matrix.
_PASSAGES_PER_TASK = (2**15, 2**23)


@dataclass(frozen=True)
class LsaConfig:
    """Latent space dimensions. Each task holds a few ``slots`` by ``rank`` matrices in memory."""

    rank: int = 128
    slots: int = 2**15
    seed: int = 0


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated term hashes of a batch of texts, with offsets marking text boundaries."""

    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        words, lengths = split_normalized_words(texts)
        return cls(hash_words(words).astype(np.uint32), lengths_to_offsets(lengths))

    @classmethod
    def read(cls, packed: pa.Array) -> TokenizedTexts:
        data, offsets = flatten_bytes(packed)
        return cls(data.view(np.uint32), offsets // TERM_BYTES)

    def packed(self) -> pa.Array:
        return to_binary_array(self.terms, self.offsets)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.terms[self.offsets[text] : self.offsets[text + 1]]

    def passages(self, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's text index, word offset and sorted slots, padded with ``slots``."""
        lengths = np.diff(self.offsets)
        text_idx, passage_idx = expand_ranges(0 * lengths, -(-lengths // PASSAGE_WORDS))
        start = passage_idx * PASSAGE_WORDS
        rows = np.full((len(text_idx), PASSAGE_WORDS), slots, np.uint32)
        rows[np.arange(PASSAGE_WORDS) < (lengths[text_idx] - start)[:, None]] = (
            self.terms % slots
        )
        rows.sort()
        tail = rows[:, _MAX_REPEATS:]
        tail[tail == rows[:, :-_MAX_REPEATS]] = slots
        return text_idx, start, rows.astype(np.min_scalar_type(slots))

    def windows(
        self, term_vectors: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (text index, word offset, unit vector) for two-passage windows."""
        text_idx, start, rows = self.passages(len(term_vectors) - 1)
        has_next = np.diff(text_idx, append=-1) == 0
        window_starts = np.flatnonzero(has_next | (start == 0))
        for offset in range(0, len(window_starts), batch_size):
            idx = window_starts[offset : offset + batch_size]
            projected = project(rows[idx[0] : idx[-1] + 2], term_vectors)
            vectors = projected[idx - idx[0]] + projected[idx - idx[0] + has_next[idx]]
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            yield text_idx[idx], start[idx], vectors / np.maximum(norms, 1e-20)[:, None]


def project(passages: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Project each passage by summing the term vectors of its slots."""
    total = np.zeros((len(passages), term_vectors.shape[1]), np.float32)
    for slots in passages.T:
        total += term_vectors.take(slots, axis=0)
    return total


def fit_term_vectors(
    corpus: DataFrame, queries: DataFrame, config: LsaConfig
) -> np.ndarray:
    """Return each slot's row of the leading right singular vectors, scaled by its IDF.

    The matrix holds all corpus and query passages. The ``queries`` are upweighted to the same
    total weight as the corpus, so that the latent space separates them even if they are few.
    Components get the most weight when their singular value matches a typical query's. Stronger
    ones are common to all texts in a language, and weaker ones carry little query signal.
    """
    count_expr = f"coalesce(sum(ceil(length(terms) / {TERM_BYTES * PASSAGE_WORDS})), 0)"
    n_corpus, n_query = (
        df.selectExpr(count_expr).first()[0] for df in (corpus, queries)
    )
    weight = lit(max(1.0, n_corpus / max(n_query, 1))).alias("weight")
    texts = corpus.selectExpr("terms", "1D AS weight").union(
        queries.select("terms", weight)
    )
    max_tasks, min_tasks = (
        (n_corpus + n_query) // size + 1 for size in _PASSAGES_PER_TASK
    )
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    aggregate = partial(
        _aggregate_passages,
        texts.coalesce(max(min_tasks, min(max_tasks, cores))),
        config.slots,
    )

    idf = 1 + np.log(
        (n_corpus + n_query) / np.maximum(aggregate(_count, (config.slots + 1, 1)), 1)
    )
    idf[config.slots], shape = 0, (config.slots + 1, config.rank + _OVERSAMPLING)
    gaussian = np.random.default_rng(config.seed).standard_normal(shape, np.float32)
    basis = _orthonormalize(
        idf
        * aggregate(
            partial(_accumulate_gram_product, term_vectors=idf * gaussian), shape
        )
    )
    basis *= idf
    covariance = aggregate(
        partial(_accumulate_covariance, term_vectors=basis), shape[1:] * 2
    )
    eigvals, eigvecs = (
        arr[..., ::-1][..., : config.rank] for arr in np.linalg.eigh(covariance)
    )
    singular_values = np.sqrt(np.maximum(eigvals, np.finfo(np.float32).tiny))
    singular_values /= singular_values[min(config.rank, n_query) // 2]
    return basis @ (eigvecs * np.minimum(1 / singular_values, np.sqrt(singular_values)))


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, zeroing directions due to rounding error."""
    matrix = matrix.astype(np.float64)
    eigvals, eigvecs = np.linalg.eigh(matrix.T @ matrix)
    norms = np.sqrt(np.where(eigvals > 1e-11 * eigvals[-1], eigvals, np.inf))
    return (matrix @ (eigvecs / norms)).astype(np.float32)


def _count(total: np.ndarray, passages: np.ndarray, _: float) -> None:
    """Accumulate the number of passages containing each slot, ignoring weights."""
    is_first = np.ones(passages.shape, bool)
    is_first[:, 1:] = passages[:, 1:] != passages[:, :-1]
    total[:, 0] += np.bincount(passages[is_first], minlength=len(total))


def _accumulate_gram_product(
    total: np.ndarray, passages: np.ndarray, weight: float, term_vectors: np.ndarray
) -> None:
    """Add each passage's weighted projection to the rows of ``total`` for its slots."""
    slots = passages.ravel()
    order = np.argsort(slots, kind="stable")
    starts = np.flatnonzero(run_starts(slots[order]))
    counts = np.diff(starts, append=len(slots))
    projected = weight * project(passages, term_vectors)
    for count in np.unique(counts):
        positions = order[starts[counts == count] + np.arange(count)[:, None]]
        total[slots[positions[0]]] += projected.take(
            positions // PASSAGE_WORDS, axis=0
        ).sum(0)


def _accumulate_covariance(
    total: np.ndarray, passages: np.ndarray, weight: float, term_vectors: np.ndarray
) -> None:
    projected = project(passages, term_vectors)
    total += weight * (projected.T @ projected)


def _aggregate_passages(
    texts: DataFrame, slots: int, add: Callable, shape: tuple
) -> np.ndarray:
    """Aggregate all weighted passages into one matrix, using ``add`` to accumulate them.

    Each task computes a partial sum, and these are reduced slice by slice across the cluster.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        total = np.zeros(shape, np.float32)
        for batch in batches:
            weights = batch["weight"].to_numpy()
            for weight in np.unique(weights).tolist():
                *_, rows = TokenizedTexts.read(
                    batch["terms"].filter(weights == weight)
                ).passages(slots)
                for offset in range(0, len(rows), _PASSAGES_PER_BATCH):
                    add(total, rows[offset : offset + _PASSAGES_PER_BATCH], weight)
        for start in range(0, total.size, _CELLS_PER_ROW):
            yield _make_slice_batch(
                start, total.ravel()[start : start + _CELLS_PER_ROW]
            )

    def sum_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                batch["cells"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .sum(0, np.float64)
            )
        yield _make_slice_batch(batch["start"][0].as_py(), total)

    limit_batch_size(texts.sparkSession)
    schema = "start bigint, cells array<float>"
    slices = texts.mapInArrow(sum_partition, schema).groupBy("start")
    sums = slices.applyInArrow(sum_slice, schema).toArrow().sort_by("start")
    return sums["cells"].combine_chunks().flatten().to_numpy().reshape(shape)


def _make_slice_batch(start: int, cells: np.ndarray) -> pa.RecordBatch:
    values = pa.array(cells.astype(np.float32))
    return pa.record_batch(
        {"start": [start], "cells": list_array([len(cells)], values)}
    )
