"""Content and metadata views for co-training, with a lightweight classifier for each."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catchment.kernels.arrays import list_array, run_starts
from catchment.llm.words import (
    flatten_bytes,
    lengths_to_segment_ids,
    split_normalized_words,
)

METADATA_HASH_BUCKETS = 2**16
# Character classes whose ratios are used as style features. The last holds rarer punctuation.
_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    _PROSE_PUNCTUATION,
    "!?",
    "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION + "!?"
    ),
)
NUM_STYLE_FEATURES = 2 * (len(_CHARACTER_CLASSES) + 2) + 1
# Smoothing terms added to the denominators to avoid extreme ratios for very short texts.
_EXTRA_BYTES, _EXTRA_WORDS = 24, 4
# Lexicon scores scale roughly linearly up to this value and logarithmically beyond it.
_SCORE_SCALE = 0.25
_RIDGE_PENALTY = 1.0


def extract_style_and_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each text's style features (character classes, word repetition) and distinct words."""
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    byte_classes = np.zeros((256, len(_CHARACTER_CLASSES)))
    for class_idx, characters in enumerate(_CHARACTER_CLASSES):
        byte_classes[list(characters.encode()), class_idx] = 1
    byte_counts = [
        np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
    ]
    characters = np.array(byte_counts) @ byte_classes / (sizes[:, None] + _EXTRA_BYTES)

    words, lengths = split_normalized_words(texts)
    encoded = words.dictionary_encode()
    text_idx = lengths_to_segment_ids(lengths)
    text_word_keys = text_idx << 32 | encoded.indices.to_numpy()
    adjacent_repeats = np.bincount(
        text_idx[~run_starts(text_word_keys)], minlength=len(texts)
    )
    text_word_keys.sort()
    text_idx, word_idx = np.divmod(text_word_keys[run_starts(text_word_keys)], 2**32)
    distinct_counts = np.bincount(text_idx, minlength=len(texts))
    repetition = np.column_stack([adjacent_repeats, lengths - distinct_counts]) / (
        lengths[:, None] + _EXTRA_WORDS
    )

    ratios = np.hstack([characters, repetition])
    style = np.column_stack([ratios, np.sqrt(ratios), np.log1p(lengths)]).astype(
        np.float32
    )
    return style, pc.binary_join(
        list_array(distinct_counts, encoded.dictionary.take(word_idx)), " "
    )


def append_lexicon_scores(style: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Append lexicon scores, arcsinh-transformed so that extreme values do not dominate."""
    return np.hstack([style, np.arcsinh(scores / _SCORE_SCALE)]).astype(np.float32)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class RidgeLogisticRegression:
    """L2-regularised logistic regression, used for the content view and for Platt scaling."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray,
        ridge: float = _RIDGE_PENALTY,
    ) -> RidgeLogisticRegression:
        """Fit the model with Newton's method, weighting each row by ``sample_weight``."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(0)
        scale = np.maximum(features.std(0), 0.02)
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        penalty = np.append(np.full(len(mean), ridge), 0.01)
        weights = np.zeros(len(penalty))
        for _ in range(50):
            probs = sigmoid(design @ weights)
            variance = sample_weight * probs * (1 - probs)
            residuals = sample_weight * (labels - probs)
            hessian = (design.T * variance) @ design + np.diag(penalty)
            step = np.linalg.solve(hessian, design.T @ residuals - penalty * weights)
            # Damp the Newton step, which overshoots when the classes are nearly separable.
            weights += step / max(1.0, abs(step).max())
            if abs(step).max() < 1e-4:
                break
        return cls(weights[:-1] / scale, weights[-1] - weights[:-1] @ (mean / scale))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes classifier over the hashed features of the metadata view."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, buckets: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray
    ) -> NaiveBayes:
        weights_by_label = (
            np.repeat(sample_weight * (labels == label), buckets.shape[1])
            for label in (0, 1)
        )
        neg_counts, pos_counts = (
            np.bincount(buckets.ravel(), w, METADATA_HASH_BUCKETS)
            for w in weights_by_label
        )
        # Smooth with pseudocounts from the prior, so unseen values contribute zero log-odds.
        prior = (sample_weight @ labels + 1) / (sample_weight.sum() + 2)
        return cls(
            np.log((pos_counts / prior + 8) / (neg_counts / (1 - prior) + 8)).astype(
                np.float32
            )
        )

    def log_odds(self, buckets: np.ndarray) -> np.ndarray:
        return self.weights[buckets].sum(1, dtype=np.float64)


@dataclass(frozen=True)
class CalibratedClassifier:
    """A classifier whose log-odds are calibrated by Platt scaling on held-out labelled rows."""

    classifier: RidgeLogisticRegression | NaiveBayes
    scaling: RidgeLogisticRegression

    @classmethod
    def fit(
        cls,
        classifier: RidgeLogisticRegression | NaiveBayes,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray | None = None,
    ) -> CalibratedClassifier:
        sample_weight = np.ones(len(labels)) if sample_weight is None else sample_weight
        num_pos = labels.sum()
        num_neg = (1 - labels).sum()
        if not (num_pos and num_neg):
            return cls(classifier, RidgeLogisticRegression(np.ones(1), 0.0))
        # Use Platt's smoothed targets to avoid overconfidence on small samples.
        targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
        raw_scores = classifier.log_odds(features)[:, None]
        scaling = RidgeLogisticRegression.fit(
            raw_scores, targets, sample_weight, ridge=0.1
        )
        if scaling.weights[0] < 0:
            scaling = RidgeLogisticRegression.fit(
                0 * raw_scores, targets, sample_weight
            )
        return cls(classifier, scaling)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.scaling.log_odds(self.classifier.log_odds(features)[:, None])
