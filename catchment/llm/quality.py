"""Semi-supervised document classification by co-training (Blum and Mitchell, 1998).

One classifier uses only a document's text and the other only its metadata. In each round both
score the whole corpus, and a sample of each one's confident predictions is added to the other's
training set as pseudo-labels. The final prediction multiplies their calibrated odds, treating the
views as conditionally independent.

Features are extracted in one pass and materialised. Word weights are fitted on the executors, and
refitted whenever the content view disagrees with the metadata view's pseudo-labels. Only a few
features per sampled row are collected to the driver, to train the small top-level classifiers.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, get, posexplode
from pyspark.sql.types import NumericType

from catchment.functions.sql import nested_literal, quoted
from catchment.kernels.arrays import list_array
from catchment.llm.lexicon import Lexicon
from catchment.llm.rows import SAFE_TEXT, batch_udf, pack_row, map_batches, unpack_row
from catchment.llm.sampling import stratified_sample, greedy_fill_mask
from catchment.llm.scratch import materialize, scratch_folder
from catchment.llm.views import (
    METADATA_HASH_BUCKETS,
    NUM_STYLE_FEATURES,
    CalibratedClassifier,
    RidgeLogisticRegression,
    NaiveBayes,
    sigmoid,
    extract_style_and_words,
    append_lexicon_scores,
)
from catchment.llm.words import WHITESPACE_CHARS
from catchment.session import broadcast_if_small

_LEARNERS = (RidgeLogisticRegression, NaiveBayes)
_VIEW_NAMES = ("content", "metadata")
# Classifier input columns. The scores come from the lexicon.
_VIEW_COLUMNS = ("style", "scores", "slots")
_FEATURES_SCHEMA = (
    "doc_id bigint, digest bigint, slots array<int>, style array<float>, words string"
)
_CONTENT_HASH = "xxhash64(digest, slots)"
# One in this many labelled rows is held out for calibration.
_CALIBRATION_SHARE = 4
# Number of strata that (language, class) pairs are hashed into.
_STRATA = 2**16
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Limits for a training run.

    At most ``labelled_rows`` distinct labelled texts are sampled, evenly across languages and
    classes. In each round, each view pseudo-labels ``pseudo_rows`` more rows per class, from those
    whose calibrated probability reaches ``confidence`` under both the estimated and uniform prior.
    Texts are sampled whole, as long as their distinct words fit in ``sample_bytes`` per sample.
    """

    labelled_rows: int = 10_000
    rounds: int = 3
    pseudo_rows: int = 250
    confidence: float = 0.95
    sample_bytes: int = 32_000_000


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    schedule: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Add or replace the ``quality_score``, ``toxic_score`` and ``keep`` columns.

    ``labels`` holds 0/1 ``quality`` and ``toxic`` labels for some ``doc_id`` values. ``keep`` is
    true if the quality score is at least 0.5, the toxic score is at most 0.5 and the text contains
    a word. Null, invalid, unmatched and conflicting labels are ignored; with no usable labels, all
    scores are 0.5 and pass both thresholds. Null metadata is treated as its own category. Every
    row is returned regardless of its id, and empty input gives empty output. Each text is scored
    in full, regardless of length, using about thirty times its size in task memory.
    """
    with scratch_folder(docs.sparkSession) as folder:
        trainer = _CoTrainer(
            docs, labels, ("quality", "toxic"), metadata, schedule, folder
        )
        predictions = materialize(trainer.verdicts(trainer.co_train()))
    has_word = f"coalesce(text RLIKE r'[^{WHITESPACE_CHARS}]', false) AS has_word"
    keyed = pack_row(docs, has_word, *_key_fields(docs, metadata))
    join_condition = expr(f"doc_id <=> judged_id AND {_CONTENT_HASH} = contents")
    return unpack_row(
        keyed.join(
            broadcast_if_small(predictions, predictions.count()), join_condition
        ),
        quality_score="quality",
        toxic_score="toxic",
        keep="has_word AND quality >= 0.5 AND toxic <= 0.5",
    )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    metadata: Sequence[str],
    schedule: TrainingConfig = TrainingConfig(),
) -> CoTrainedModel:
    """Train a classifier pair for each column of ``labels`` named in ``targets``."""
    with scratch_folder(docs.sparkSession) as folder:
        trainer = _CoTrainer(docs, labels, targets, metadata, schedule, folder)
        ensemble = trainer.co_train()
        return CoTrainedModel(trainer.lexicon, metadata, ensemble)


def probabilities(docs: DataFrame, model: CoTrainedModel) -> Column:
    """Return an array column of per-target probabilities. ``docs`` needs the model's metadata."""
    predict_udf = batch_udf(docs.sparkSession, model.verdicts, "array<double>")
    return predict_udf(expr(SAFE_TEXT), _slots(docs, model.metadata))


@dataclass(frozen=True)
class ClassifierPair:
    """The two calibrated classifiers for one target, and its prior log-odds."""

    classifiers: list[CalibratedClassifier]
    prior: float

    def log_odds(self, views: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [clf.log_odds(view) for clf, view in zip(self.classifiers, views)]


@dataclass(frozen=True)
class ClassifierEnsemble:
    """One classifier pair per target."""

    pairs: Sequence[ClassifierPair]

    def opinions(self, views: Sequence[np.ndarray]) -> np.ndarray:
        """Return single-view probabilities: one column per (target, view), indexed by ``voice``."""
        return sigmoid(
            np.column_stack([z for pair in self.pairs for z in pair.log_odds(views)])
        )

    def verdicts(self, views: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of each target, combining both views."""
        return sigmoid(
            np.column_stack([sum(p.log_odds(views)) - p.prior for p in self.pairs])
        )


@dataclass(frozen=True)
class CoTrainedModel:
    """An ensemble, with the lexicon and metadata column names needed to score new documents."""

    lexicon: Lexicon
    metadata: Sequence[str]
    jury: ClassifierEnsemble

    def verdicts(self, texts: pa.Array, slots: pa.Array) -> pa.Array:
        style, words = extract_style_and_words(texts)
        content = append_lexicon_scores(style, self.lexicon.scores(words))
        return _as_lists(self.jury.verdicts([content, _as_matrix(slots)]))


def _as_lists(matrix: np.ndarray) -> pa.Array:
    return list_array(np.full(len(matrix), matrix.shape[1]), pa.array(matrix.ravel()))


def _as_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _asking(rows: DataFrame, predict_fn) -> Column:
    """Return a column that applies an ensemble's prediction method to every row."""

    def predict_batch(style: pa.Array, scores: pa.Array, slots: pa.Array) -> pa.Array:
        content = append_lexicon_scores(_as_matrix(style), _as_matrix(scores))
        return _as_lists(predict_fn([content, _as_matrix(slots)]))

    return batch_udf(rows.sparkSession, predict_batch, "array<double>")(*_VIEW_COLUMNS)


def _slots(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata value into a bucket. Numeric values are first binned on a log scale."""
    slots = []
    for i, name in enumerate(metadata):
        value = quoted(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = f"sign({value}) * rint(log2(abs(double({value})) + 1))"
        slots.append(f"pmod(xxhash64({i}, string({value})), {METADATA_HASH_BUCKETS})")
    return expr(f"CAST(array({', '.join(slots)}) AS array<int>) AS slots")


def _key_fields(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    """Return the join key columns. Rows with the same key get the same prediction."""
    key_exprs = "bigint(doc_id) AS doc_id", "xxhash64(text) AS digest"
    return [*map(expr, key_exprs), _slots(docs, metadata)]


def _extract_features(docs: pa.RecordBatch) -> pa.RecordBatch:
    style, words = extract_style_and_words(docs["text"])
    features = docs.drop_columns("text").append_column("style", _as_lists(style))
    return features.append_column("words", words)


@dataclass(frozen=True)
class _Sample:
    """Sampled rows, each with a text ``digest``, ``style`` features and metadata ``slots``."""

    rows: pd.DataFrame
    slot_count: int

    def matrix(self, name: str, width: int, dtype: type = float) -> np.ndarray:
        return np.array(self.rows[name].tolist(), dtype).reshape(len(self.rows), width)

    def views(self, scores: dict[int, np.ndarray], targets: int) -> list[np.ndarray]:
        row_scores = np.reshape(
            [scores[digest] for digest in self.rows["digest"]], (-1, targets)
        )
        content = append_lexicon_scores(
            self.matrix("style", NUM_STYLE_FEATURES), row_scores
        )
        return [content, self.matrix("slots", self.slot_count, int)]

    def where(self, mask: np.ndarray) -> _Sample:
        return replace(self, rows=self.rows[mask])


class _CoTrainer:
    """A single co-training run over document features materialised in a scratch folder."""

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        targets: Sequence[str],
        metadata: Sequence[str],
        schedule: TrainingConfig,
        folder: str,
    ):
        self._spark = docs.sparkSession
        self._schedule = schedule
        self._folder = folder
        self._names = targets
        self._targets = len(targets)
        self._slot_count = len(metadata)
        language = expr("xxhash64(lang)" if "lang" in docs.columns else "0L").alias(
            "language"
        )
        rows = docs.select(
            language, *_key_fields(docs, metadata), expr(f"{SAFE_TEXT} AS text")
        )
        features = map_batches(
            rows, _extract_features, f"language bigint, {_FEATURES_SCHEMA}"
        )
        features = features.selectExpr("*", "octet_length(words) AS bytes")
        self._features = materialize(features, f"{folder}/features")

        self._known = self._draw_labels(labels, targets)
        true_labels = self._known.matrix("labels", self._targets)
        self._lessons = dict(zip(self._known.rows["digest"], true_labels))
        self._lexicons = 0
        self._learn_words(also_score=[])

    def co_train(self) -> ClassifierEnsemble:
        ensemble = self._teach(None)
        for round_num in range(1, self._schedule.rounds + 1):
            pseudo_labels = self._confident_rows(
                ensemble, round_num * self._schedule.pseudo_rows
            )
            pseudo_labels = pseudo_labels.where(
                self._believed(pseudo_labels, pseudo_labels.rows["voice"])
            )
            if self._add_lessons(pseudo_labels):
                self._learn_words(also_score=pseudo_labels.rows["digest"])
                pseudo_labels = pseudo_labels.where(
                    self._believed(pseudo_labels, pseudo_labels.rows["voice"])
                )
            ensemble = self._teach(pseudo_labels)
            view_counts = np.bincount(
                pseudo_labels.rows["voice"] % 2, minlength=2
            ).tolist()
            _log.info(
                "Round %d passed on %s", round_num, dict(zip(_VIEW_NAMES, view_counts))
            )
        return ensemble

    def verdicts(self, ensemble: ClassifierEnsemble) -> DataFrame:
        """Return one row per (``judged_id``, ``contents`` hash), with a probability per target."""
        rows = self._all_rows()
        target_cols = (
            F.min(get("verdicts", i)).alias(name) for i, name in enumerate(self._names)
        )
        return (
            rows.withColumn("verdicts", _asking(rows, ensemble.verdicts))
            .groupBy(expr("doc_id AS judged_id"), expr(f"{_CONTENT_HASH} AS contents"))
            .agg(*target_cols)
        )

    def _sample(self, sampled: pd.DataFrame) -> _Sample:
        within_budget = greedy_fill_mask(
            sampled["bytes"].to_numpy(), self._schedule.sample_bytes
        )
        return _Sample(sampled[within_budget], self._slot_count)

    def _draw_labels(self, labels: DataFrame, targets: Sequence[str]) -> _Sample:
        """Sample texts with their ``labels``, deduplicated so that identical texts count once."""
        values = (f"try_cast({quoted(target)} AS double)" for target in targets)
        label_exprs = (
            f"if(min({v}) = max({v}) AND min({v}) IN (0, 1), min({v}), NULL)"
            for v in values
        )
        valid_df = (
            labels.groupBy("doc_id")
            .agg(expr(f"array({', '.join(label_exprs)}) AS labels"))
            .where("exists(labels, label -> label IS NOT NULL)")
            .join(self._features.drop("words"), "doc_id")
            .selectExpr(
                "*", f"pmod(xxhash64(language, string(labels)), {_STRATA}) AS stratum"
            )
            .withColumn("ticket", col("digest"))
        )
        valid_df = materialize(valid_df, f"{self._folder}/labelled")
        limit = self._schedule.labelled_rows
        return self._sample(
            stratified_sample(valid_df, limit, limit, _STRATA).drop_duplicates("digest")
        )

    def _all_rows(self) -> DataFrame:
        """Return all documents with their ``scores`` from the current lexicon."""
        if self._scored is None:
            lexicon = self.lexicon
            rows = self._features.drop("language")

            def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
                scores = _as_lists(lexicon.scores(batch["words"]))
                return batch.drop_columns("words").append_column("scores", scores)

            schema = f"{rows.drop('words').schema.toDDL()}, scores array<double>"
            path = f"{self._folder}/scored-{self._lexicons}"
            self._scored = materialize(map_batches(rows, score_batch, schema), path)
        return self._scored

    def _confident_rows(self, ensemble: ClassifierEnsemble, size: int) -> _Sample:
        """Sample high-confidence unlabelled rows for each classifier (``voice``) and class."""
        labelled = pa.table(
            {"digest": pa.array(self._known.rows["digest"], pa.int64())}
        )
        labelled = broadcast(self._spark.createDataFrame(labelled))
        pool = self._all_rows().join(labelled, "digest", "anti")
        # Adjust the thresholds for the class prior: predictions that only reflect it add no signal.
        priors = np.repeat([p.prior for p in ensemble.pairs], 2)
        confidence = self._schedule.confidence
        margin = math.log(confidence / (1 - confidence))
        thresholds = np.minimum(priors, 0) - margin, np.maximum(priors, 0) + margin
        lows, highs = (
            nested_literal(sigmoid(t).tolist(), "array<double>") for t in thresholds
        )
        confident_df = (
            pool.select(
                "*",
                posexplode(_asking(pool, ensemble.opinions)).alias("voice", "opinion"),
            )
            .where(f"opinion <= {lows}[voice] OR opinion >= {highs}[voice]")
            .selectExpr(
                "digest", "bytes", *_VIEW_COLUMNS, "voice", "rint(opinion) AS label"
            )
            .selectExpr(
                "*",
                "2 * voice + int(label) AS stratum",
                "xxhash64(digest, slots) ticket",
            )
        )
        sample = self._sample(stratified_sample(confident_df, size))
        self._scores = (
            dict(zip(sample.rows["digest"], sample.rows["scores"])) | self._scores
        )
        return sample

    def _believed(self, pseudo_labels: _Sample, clf_idx: pd.Series) -> np.ndarray:
        """Refit on all pseudo-labels and return a mask of those the given classifiers agree with.

        Dropping labels that a view no longer predicts keeps the other view from reinforcing them.
        """
        probs = self._teach(pseudo_labels).opinions(
            pseudo_labels.views(self._scores, self._targets)
        )
        return (
            np.rint(probs[np.arange(len(clf_idx)), clf_idx])
            == pseudo_labels.rows["label"].to_numpy()
        )

    def _add_lessons(self, pseudo_labels: _Sample) -> bool:
        """Add metadata pseudo-labels that the content view disagrees with as lexicon examples."""
        clf_idx = pseudo_labels.rows["voice"]
        previous_count = len(self._lessons)
        disagrees = (clf_idx % 2 == 1) & ~self._believed(
            pseudo_labels, clf_idx // 2 * 2
        )
        for row in pseudo_labels.rows[disagrees].itertuples():
            labels = self._lessons.setdefault(
                row.digest, np.full(self._targets, np.nan)
            )
            labels[row.voice // 2] = row.label
        return len(self._lessons) > previous_count

    def _learn_words(self, also_score: Iterable[int]) -> None:
        """Fit the lexicon and compute out-of-sample scores for its examples and ``also_score``."""
        labels_by_digest = (
            dict.fromkeys(also_score, np.full(self._targets, np.nan)) | self._lessons
        )
        labels = pa.array(list(labels_by_digest.values()), pa.list_(pa.float64()))
        lookup = pa.table(
            {"ticket": pa.array(list(labels_by_digest), pa.int64()), "labels": labels}
        )
        texts = self._features.selectExpr("digest AS ticket", "words")
        examples = texts.join(broadcast(self._spark.createDataFrame(lookup)), "ticket")
        self.lexicon, self._scores = Lexicon.fit(examples.distinct(), self._targets)
        self._scored, self._lexicons = None, self._lexicons + 1

    def _teach(self, pseudo_labels: _Sample | None) -> ClassifierEnsemble:
        """Fit each view on the true labels and the other view's pseudo-labels, then calibrate it.

        The content view upweights rare languages and classes so that the largest do not dominate.
        Odds are estimated with inverse sampling weights, which restore the true proportions.
        """
        labelled = self._known.rows
        views = self._known.views(self._scores, self._targets)
        pseudo_views = pseudo_labels and pseudo_labels.views(
            self._scores, self._targets
        )
        sample_sizes = (
            labelled.groupby("stratum")["digest"].transform("size").to_numpy()
        )
        weights = sample_sizes**-0.5, labelled["stratum_rows"].to_numpy() / sample_sizes
        balance_weights, sampling_weights = (
            w * len(w) / (w.sum() or 1) for w in weights
        )
        holdout = labelled["digest"].to_numpy() % _CALIBRATION_SHARE == 0
        pairs = []
        for target, labels in enumerate(self._known.matrix("labels", self._targets).T):
            train_mask, calib_mask = (
                ~np.isnan(labels) & ~holdout,
                ~np.isnan(labels) & holdout,
            )
            classifiers = []
            calib_data = (labels[calib_mask], sampling_weights[calib_mask])
            for view, (learner, weight) in enumerate(
                zip(_LEARNERS, (balance_weights, sampling_weights))
            ):
                train_sets = [
                    (views[view][train_mask], labels[train_mask], weight[train_mask])
                ]
                if pseudo_labels:
                    from_other_view = (
                        pseudo_labels.rows["voice"].to_numpy() == 2 * target + 1 - view
                    )
                    label = pseudo_labels.rows["label"].to_numpy()[from_other_view]
                    train_sets.append(
                        (
                            pseudo_views[view][from_other_view],
                            label,
                            np.ones(len(label)),
                        )
                    )
                fitted = learner.fit(*map(np.concatenate, zip(*train_sets)))
                classifiers.append(
                    CalibratedClassifier.fit(
                        fitted, views[view][calib_mask], *calib_data
                    )
                )
            neg, pos = (
                sampling_weights[calib_mask & (labels == label)].sum()
                for label in (0, 1)
            )
            pairs.append(
                ClassifierPair(classifiers, math.log(pos / neg) if pos and neg else 0.0)
            )
        return ClassifierEnsemble(pairs)
