"""A linear text classifier over hashed word and character n-gram features.

The model is a support vector machine whose features are scaled by their naive Bayes log-count
ratios (NBSVM; Wang and Manning, 2012). Estimates from low counts are shrunk, and character n-grams
pool evidence across related words, so languages with few labelled examples can be learned too.

Each input text is a space-separated string of its distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from catchment.llm.rows import release_memory
from catchment.llm.scratch import materialize, scratch_folder
from catchment.llm.words import (
    xxhash64_words,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_words,
)

# Words are hashed into the first half of the feature slots, and character n-grams into the second.
_HALF_BITS = 20
_HALF_SLOTS = 2**_HALF_BITS
_MAX_NGRAM_LENGTH = 7
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_BATCH = 2**13
# Additive smoothing pseudocount for each feature in each class.
_PRIOR_COUNT = 0.5
# Counts at which the log-count ratio is shrunk by half, for words and n-grams respectively.
_SHRINKAGE_COUNTS = (3, 10)
_TYPICAL_WORDS, _EXTRA_WORDS = 150, 20
_RIDGE_PENALTY = 100.0
# Drop features below this rate, since the ridge penalty would keep their weights near zero.
_MIN_RATE = 1e-3
_FOLDS = 4
# Stopping criteria for Newton's method: maximum iterations and minimum relative loss improvement.
_NEWTON_STEPS, _LEAST_GAIN = 30, 0.01
# Stopping criteria for each conjugate gradient solve: maximum iterations and relative residual.
_INNER_STEPS, _RESIDUAL_LEFT = 25, 0.1
_FIT_RESULT_SCHEMA = pa.schema(
    {
        "fold": pa.int32(),
        "target": pa.int32(),
        "tickets": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
        "weights": pa.binary(),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """A linear model whose ``weights`` have one row per label and one column per feature slot."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, targets: int
    ) -> tuple[Lexicon, dict[int, np.ndarray]]:
        """Fit on a bounded sample of ``words`` and ``labels``, where each label is 0, 1 or NaN.

        Also returns each example's out-of-fold scores, keyed by its unique ``ticket``, which
        indicate how reliable scores on unseen texts are. One model is fitted per held-out fold
        and one on all rows, each in its own task.
        """
        fitted = (
            examples.selectExpr("*", f"explode(sequence(0, {_FOLDS})) AS fold")
            .repartitionById(_FOLDS + 1, "fold")
            .groupBy("fold")
            .applyInArrow(_fit_without_fold, from_arrow_schema(_FIT_RESULT_SCHEMA))
        )
        with scratch_folder(examples.sparkSession) as folder:
            models = materialize(fitted, folder).toArrow().to_pylist()
        weights = np.zeros((targets, 2 * _HALF_SLOTS), np.float32)
        scores = {}
        for model in models:
            if model["fold"] == _FOLDS:
                weights[model["target"]] = _deserialize_lexicon(
                    model["weights"]
                ).weights
            for example_id, score in zip(model["tickets"], model["scores"]):
                scores.setdefault(example_id, np.zeros(targets))[
                    model["target"]
                ] = score
        return cls(weights), scores

    def __reduce__(self) -> tuple:
        """Compress the weights when pickling for executors, since most are zero."""
        return _deserialize_lexicon, (zstandard.compress(self.weights.tobytes()),)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per text and one column per label."""
        tokenized = _TokenizedTexts(texts)
        by_word = np.zeros((len(self.weights), tokenized.texts.width))
        for word_ids, slots in tokenized.entries():
            for total, weights in zip(by_word, self.weights):
                np.add.at(total, word_ids, weights.take(slots).astype(float))
        return np.column_stack(
            [tokenized.texts.times(row) * tokenized.factors for row in by_word]
        )


def _deserialize_lexicon(packed: bytes) -> Lexicon:
    return Lexicon(
        np.frombuffer(zstandard.decompress(packed), np.float32).reshape(
            -1, 2 * _HALF_SLOTS
        )
    )


def _length_factor(n_distinct_words: np.ndarray) -> np.ndarray:
    """Return length normalization factors, since score noise grows with sqrt(distinct words)."""
    return np.sqrt(_TYPICAL_WORDS / (n_distinct_words + _EXTRA_WORDS))


def _slots(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word ids, feature slots) for whole words, then for n-grams of space-padded words."""
    shift = np.uint64(64 - _HALF_BITS)
    yield np.arange(len(words)), (xxhash64_words(words) >> shift).view(np.int64)
    word_ids = lengths_to_segment_ids(pc.utf8_length(words).to_numpy() + 2)
    padded = f" {'  '.join(words.to_numpy(zero_copy_only=False))} ".encode("utf-32-le")
    code_points = np.frombuffer(padded, "<u4", len(word_ids)).astype(np.uint64)
    hashes = code_points * _HASH_MULTIPLIER
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        within_word = np.flatnonzero(word_ids[:-offset] == word_ids[offset:])
        yield word_ids[within_word], _HALF_SLOTS + (hashes[within_word] >> shift).view(
            np.int64
        )


@dataclass(frozen=True)
class _SparseBinaryMatrix:
    """A CSR-style binary matrix with ``width`` columns.

    ``sizes`` holds the number of nonzeros in each row, and ``columns`` their column indices.
    """

    sizes: np.ndarray
    columns: np.ndarray
    width: int

    def times(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.sizes))
        nonempty = np.flatnonzero(self.sizes)
        sums[nonempty] = np.add.reduceat(
            values.take(self.columns), lengths_to_offsets(self.sizes)[nonempty]
        )
        return sums

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, np.repeat(values, self.sizes), self.width)

    def rows(self, mask: np.ndarray) -> _SparseBinaryMatrix:
        return _SparseBinaryMatrix(
            self.sizes[mask], self.columns[np.repeat(mask, self.sizes)], self.width
        )

    def narrowed(
        self, mask: np.ndarray | None = None
    ) -> tuple[_SparseBinaryMatrix, np.ndarray]:
        """Select the columns in ``mask`` (default: non-empty); return the submatrix and mask."""
        if mask is None:
            mask = np.bincount(self.columns, minlength=self.width) > 0
            filtered = self
        else:
            sizes = self.times(mask.astype(np.int32)).astype(np.intp)
            filtered = _SparseBinaryMatrix(
                sizes, self.columns[mask[self.columns]], self.width
            )
        new_indices = np.cumsum(mask, dtype=np.int32) - 1
        return (
            _SparseBinaryMatrix(
                filtered.sizes, new_indices[filtered.columns], mask.sum()
            ),
            mask,
        )


@dataclass(frozen=True)
class _FeatureMatrix:
    """A text-by-feature matrix, factored into row scales, text-by-word and word-by-feature."""

    factors: np.ndarray
    texts: _SparseBinaryMatrix
    words: _SparseBinaryMatrix

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.texts.times(self.words.times(weights)) * self.factors

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return self.words.transposed_times(
            self.texts.transposed_times(values * self.factors)
        )

    def rows(self, mask: np.ndarray) -> _FeatureMatrix:
        texts, word_mask = self.texts.rows(mask).narrowed()
        return _FeatureMatrix(self.factors[mask], texts, self.words.rows(word_mask))

    def columns(self, mask: np.ndarray) -> _FeatureMatrix:
        words, _ = self.words.narrowed(mask)
        texts, word_mask = self.texts.narrowed(words.sizes > 0)
        return _FeatureMatrix(self.factors, texts, words.rows(word_mask))


class _TokenizedTexts:
    """Texts as lists of word ids. Feature slots are generated in batches to limit memory use."""

    def __init__(self, texts: pa.Array):
        words, counts = split_words(texts)
        encoded = words.dictionary_encode()
        self._words = encoded.dictionary
        self.factors = _length_factor(counts)
        self.texts = _SparseBinaryMatrix(
            counts, encoded.indices.to_numpy(), len(self._words)
        )

    def entries(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(self._words) + 1, _WORDS_PER_BATCH):
            for word_ids, slots in _slots(
                self._words[start : start + _WORDS_PER_BATCH]
            ):
                yield start + word_ids, slots

    def uses(self, groups: np.ndarray) -> np.ndarray:
        """Return length-normalized feature counts for each group of texts."""
        by_word = np.array(
            [*map(self.texts.transposed_times, groups * self.factors)], np.float32
        )
        by_slot = np.zeros((len(groups), 2 * _HALF_SLOTS), np.float32)
        for word_ids, slots in self.entries():
            for slot_counts, word_counts in zip(by_slot, by_word):
                np.add.at(slot_counts, slots, word_counts.take(word_ids))
        return by_slot

    def examples(self, slot_mask: np.ndarray) -> _FeatureMatrix:
        """Build the feature matrix for all texts, restricted to the slots in ``slot_mask``."""
        batches = (
            (word_ids, slots, slot_mask.take(slots))
            for word_ids, slots in self.entries()
        )
        selected = [
            np.int32([word_ids[mask], slots[mask]]) for word_ids, slots, mask in batches
        ]
        (word_ids, slots), new_indices = (
            np.hstack(selected),
            np.cumsum(slot_mask, dtype=np.int32) - 1,
        )
        sizes = np.bincount(word_ids, minlength=self.texts.width)
        columns = new_indices[slots[word_ids.argsort(kind="stable")]]
        return _FeatureMatrix(
            self.factors,
            self.texts,
            _SparseBinaryMatrix(sizes, columns, slot_mask.sum()),
        )


def _fit_without_fold(sample: pa.Table) -> pa.Table:
    """Fit one model per label, holding out the sample's fold.

    Returns one row per label with the held-out scores, or with the weights when fitting on all
    rows. Positive weights indicate the label's minority class.
    """
    release_memory()
    (sample,) = sample.sort_by("ticket").combine_chunks().to_batches()
    fold = sample["fold"][0].as_py()
    example_ids = sample["ticket"].to_numpy()
    labels = (
        sample["labels"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(sample), -1)
        .T
    )
    tokenized = _TokenizedTexts(sample["words"])
    held_out = (example_ids >> 8) % _FOLDS == fold
    models = []
    release_memory()
    is_train = ~np.isnan(labels) & ~held_out
    rare = is_train & (
        labels == (2 * labels.sum(1, where=is_train) <= is_train.sum(1))[:, None]
    )
    rates = np.array(
        [
            *map(
                _compute_feature_rates,
                *np.split(tokenized.uses(np.vstack([is_train & ~rare, rare])), 2),
            )
        ]
    )
    slot_mask = (rates >= _MIN_RATE).any(0)
    shared_features = tokenized.examples(slot_mask)
    for target, (target_rates, row_mask, signs) in enumerate(
        zip(rates, is_train, 2.0 * rare - 1)
    ):
        selected = target_rates >= _MIN_RATE
        weights = np.zeros(2 * _HALF_SLOTS, np.float32)
        features = shared_features.columns(selected[slot_mask])
        scales = np.sqrt(target_rates[selected])
        weights[selected] = scales * _minimize_hinge_loss(
            features.rows(row_mask), scales, signs[row_mask]
        )
        packed = zstandard.compress(weights.tobytes()) if fold == _FOLDS else None
        scores = features.times(weights[selected])[held_out]
        models.append((fold, target, example_ids[held_out], scores, packed))
        release_memory()
    return pa.Table.from_struct_array(pa.array(models, pa.struct(_FIT_RESULT_SCHEMA)))


def _compute_feature_rates(common: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """Derive each feature's inverse regularization strength from its minority-class log ratio."""
    prior = (rare.sum() + 1) / (rare.sum() + common.sum() + 2)
    rates = np.zeros_like(rare)
    seen = np.flatnonzero(rare)
    ratio = (rare[seen] / prior + _PRIOR_COUNT) / (
        common[seen] / (1 - prior) + _PRIOR_COUNT
    )
    shrinkage = rare[seen] / (
        rare[seen] + np.take(_SHRINKAGE_COUNTS, seen // _HALF_SLOTS)
    )
    rates[seen] = (np.maximum(np.log(ratio), 0) * shrinkage) ** 4 / _RIDGE_PENALTY
    return rates


def _minimize_hinge_loss(
    features: _FeatureMatrix, scales: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Minimize the squared hinge loss with a ridge penalty using Newton's method.

    The last parameter is the intercept, as an offset from -1. Each step uses only the active set
    (the examples inside the margin), which shrinks quickly.
    """

    def matvec(matrix: _FeatureMatrix, params: np.ndarray) -> np.ndarray:
        return matrix.times(scales * params[:-1]) + params[-1]

    def rmatvec(matrix: _FeatureMatrix, values: np.ndarray) -> np.ndarray:
        return np.append(scales * matrix.transposed_times(values), values.sum())

    def loss(params: np.ndarray, outputs: np.ndarray) -> float:
        return (
            np.square(params).sum()
            + np.square(np.maximum(1 - signs * outputs, 0)).sum()
        )

    params, outputs = np.zeros(len(scales) + 1), np.full(len(signs), -1.0)
    for _ in range(_NEWTON_STEPS):
        is_active = signs * outputs <= 1
        prev_loss = loss(params, outputs)
        active = features.rows(is_active)
        neg_gradient = rmatvec(active, (signs - outputs)[is_active]) - params
        step = _conjugate_gradients(
            lambda v: v + rmatvec(active, matvec(active, v)), neg_gradient
        )
        output_delta = matvec(features, step)
        step_sizes = 0.5 ** np.arange(6)
        losses = [
            loss(params + size * step, outputs + size * output_delta)
            for size in step_sizes
        ]
        step_size = step_sizes[np.argmin(losses)]
        params, outputs = params + step_size * step, outputs + step_size * output_delta
        if min(losses) >= (1 - _LEAST_GAIN) * prev_loss:
            break
    return params[:-1]


def _conjugate_gradients(matvec, rhs: np.ndarray) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for a positive definite linear operator."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    residual_sq = np.square(rhs).sum()
    tolerance_sq = _RESIDUAL_LEFT**2 * residual_sq
    for _ in range(_INNER_STEPS):
        if residual_sq <= tolerance_sq:
            break
        product = matvec(direction)
        step_size = residual_sq / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        residual_sq, prev_residual_sq = np.square(residual).sum(), residual_sq
        direction = residual + residual_sq / prev_residual_sq * direction
    return solution
