"""Fitting, cross-validating, saving and applying Spark ML models over feature tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from catchment.functions.sql import quote_all, quoted
from catchment.session import run_concurrently
from catchment.sources.sinks import write_table
from catchment.sources.workspace import checkpoint_observing

log = logging.getLogger(__name__)

NUM_FOLDS = 5
NUM_KMEANS_RUNS = 3
_NON_NEGATIVE_PREDICTION = "greatest(0D, prediction)"


def fold_expr(key: str) -> str:
    """Return a SQL expression that assigns each row to a fold based only on its key."""
    return f"int(pmod(xxhash64({key}), {NUM_FOLDS}))"


@dataclass(frozen=True)
class FeatureModel:
    """A fitted pipeline that adds ``prediction``, together with its required feature columns."""

    pipeline: PipelineModel
    features: Sequence[str]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Raise ``ValueError`` if a feature is missing."""
        if missing := [name for name in self.features if name not in df.columns]:
            raise ValueError(f"The table lacks these features of the model: {missing}.")
        scored = self.pipeline.transform(df)
        return scored.selectExpr(
            *quote_all(df.columns), f"prediction AS {quoted(output_col)}"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        feature_names_df = spark.range(0, 1, 1, 1).select(
            lit(list(self.features)).alias("features")
        )
        run_concurrently(
            spark,
            [
                lambda: self.pipeline.write().overwrite().save(f"{path}/pipeline"),
                lambda: write_table(feature_names_df, path, "features"),
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        feature_names_df = spark.read.schema("features array<string>").parquet(
            f"{path}/features"
        )
        return cls(
            PipelineModel.load(f"{path}/pipeline"), feature_names_df.first()["features"]
        )


@dataclass(frozen=True)
class RegressionSpec:
    """Specification of a regression model for a non-negative ``label`` expression.

    The estimator is trained on ``terms``, which are non-null expressions over ``features``.
    """

    label: str
    features: Sequence[str]
    terms: Sequence[str]
    estimator: Estimator

    def fit(self, df: DataFrame) -> FeatureModel:
        examples, metrics = self._examples(df)
        return self._model(self._learn(examples, metrics["rows"] > 0))

    def cross_fit(
        self, df: DataFrame, key: str, output_col: str
    ) -> tuple[DataFrame, FeatureModel]:
        """Return out-of-fold predictions for every row, and a model fitted on all rows.

        The returned DataFrame is ``df`` with ``fold`` and ``output_col`` added.
        """
        df = df.selectExpr("*", f"{fold_expr(key)} AS fold")
        examples, metrics = self._examples(df, folds="collect_set(fold)")

        def predict_held_out(fold: int) -> DataFrame:
            test_df = examples.where(f"fold = {fold}")
            train_df = examples.where(f"fold != {fold}")
            return self._learn(train_df, len(metrics["folds"]) > 1).transform(test_df)

        jobs = [partial(self._learn, examples, metrics["rows"] > 0)]
        jobs += [partial(predict_held_out, fold) for fold in metrics["folds"] or [0]]
        full_model, *fold_predictions = run_concurrently(df.sparkSession, jobs)
        predictions = reduce(DataFrame.union, fold_predictions).selectExpr(
            *quote_all(df.columns),
            f"{_NON_NEGATIVE_PREDICTION} AS {quoted(output_col)}",
        )
        return predictions, self._model(full_model)

    def _preparation(self) -> list[Transformer]:
        term_cols = [f"_term_{i}" for i in range(len(self.terms))]
        terms_sql = ", ".join(
            f"double({term}) AS {name}" for term, name in zip(self.terms, term_cols)
        )
        return [
            SQLTransformer(statement=f"SELECT *, {terms_sql} FROM __THIS__"),
            VectorAssembler(inputCols=term_cols, outputCol="features"),
        ]

    def _examples(self, df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
        prepared = PipelineModel(self._preparation()).transform(df)
        examples = prepared.selectExpr(
            *quote_all(df.columns), "features", f"{self.label} AS label"
        )
        return checkpoint_observing(examples, **aggregates)

    def _learn(self, examples: DataFrame, has_rows: bool) -> Transformer:
        if has_rows:
            return self.estimator.copy().fit(examples)
        log.warning(
            "There are no rows from which to learn %s; every estimate is 0.", self.label
        )
        return SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")

    def _model(self, fitted_model: Transformer) -> FeatureModel:
        clip_sql = f"SELECT * EXCEPT (prediction), {_NON_NEGATIVE_PREDICTION} AS prediction FROM __THIS__"
        stages = [
            *self._preparation(),
            fitted_model,
            SQLTransformer(statement=clip_sql),
        ]
        return FeatureModel(PipelineModel(stages), self.features)


def fit_segments(
    df: DataFrame, features: Sequence[str], num_segments: int
) -> FeatureModel:
    """Standardise the features, run k-means with several seeds and return the lowest-cost model.

    Features must be non-null. The model holds the scaler and centroids; segment ids start at 0.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw")
    vectors = assembler.transform(df).select("_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled = scaler.transform(vectors).select("features").persist()
    try:
        estimators = [
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3)
            for seed in range(NUM_KMEANS_RUNS)
        ]
        models = run_concurrently(
            df.sparkSession, [partial(kmeans.fit, scaled) for kmeans in estimators]
        )
    finally:
        scaled.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return FeatureModel(PipelineModel([assembler, scaler, best_model]), features)
