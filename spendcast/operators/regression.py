"""Fitting the spend regression with MLlib: index, one-hot, assemble, least squares."""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.operators.features import RegressionSpec, category_labels, feature_stages, is_number
from spendcast.operators.linear_model import INVALID_FEATURE, UNSEEN_CATEGORY, LinearModel


def regressor(**params) -> LinearRegression:
    """Ordinary least squares with an intercept and no penalty (MLlib's defaults)."""
    base = dict(featuresCol="features", labelCol="label", predictionCol="prediction",
                regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=True,
                solver="auto", maxIter=100, tol=1e-6)
    base.update(params)
    return LinearRegression(**base)


@dataclass
class FittedRegression:
    pipeline: PipelineModel
    spec: RegressionSpec
    labels: list[str]
    constant: tuple[str, ...]

    def linear_model(self) -> LinearModel:
        """The fitted weights in registry form; constant columns get weight 0."""
        lr = self.pipeline.stages[-1]
        coef = [float(x) for x in lr.coefficients.toArray()]
        n_slots = len(self.labels) - 1
        fitted = dict(zip([c for c in self.spec.numeric if c not in self.constant], coef[n_slots:]))
        numeric = [fitted.get(c, 0.0) for c in self.spec.numeric]
        return LinearModel(
            label_col=self.spec.label, categorical_col=self.spec.categorical,
            category_labels=tuple(self.labels), numeric_cols=tuple(self.spec.numeric),
            weights=tuple(coef[:n_slots] + numeric), intercept=float(lr.intercept))

    def terms(self) -> list[tuple[str, float]]:
        """(feature, weight) per model term: slots, numeric columns, then the intercept."""
        model = self.linear_model()
        slots = [(f"{self.spec.categorical}={c}", w)
                 for c, w in zip(self.labels[:-1], model.slot_weights)]
        return slots + list(zip(self.spec.numeric, model.numeric_weights)) + [
            ("intercept", model.intercept)]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df)

    def save(self, path: str) -> None:
        """Write all fitted stages to ``path``, replacing any model saved there before."""
        self.pipeline.write().overwrite().save(path)


def constant_columns(train: DataFrame, columns: tuple[str, ...]) -> tuple[str, ...]:
    """Numeric columns that hold one value across the training rows (one small aggregate)."""
    if not columns:
        return ()
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min_{c}"),
                 F.max(F.col(c).cast("double")).alias(f"max_{c}")]
    row = train.agg(*aggs).first()
    return tuple(c for c in columns if row[f"min_{c}"] == row[f"max_{c}"])


def fit_regression(train: DataFrame, spec: RegressionSpec, labels: list[str] | None = None,
                   **params) -> FittedRegression:
    """Fit the pipeline on ``train``, which must hold a double ``label`` column.

    Categories and their order come from the training rows. A numeric column that is constant
    in training cannot be told apart from the intercept; it is left out of the fit and reported
    with weight 0, which is the least-squares answer without it.
    """
    if spec.label in spec.numeric:
        warnings.warn(f"label {spec.label!r} is also a feature; the fit is the identity",
                      stacklevel=2)
    labels = labels if labels is not None else category_labels(train, spec.categorical)
    constant = constant_columns(train, spec.numeric)
    kept = tuple(c for c in spec.numeric if c not in constant)
    stages = feature_stages(labels, spec, numeric=kept) + [regressor(**params)]
    pipeline = Pipeline(stages=stages).fit(train)
    return FittedRegression(pipeline, spec, labels, constant)


def fit_penalties(train: DataFrame, spec: RegressionSpec,
                  penalties: tuple[float, ...]) -> list[FittedRegression]:
    """Fit one model for each penalty on the squared weights of standardized features.

    The rows are encoded once for all of them. See ``fit_regression`` for the rest.
    """
    labels, constant = category_labels(train, spec.categorical), constant_columns(train, spec.numeric)
    kept = tuple(c for c in spec.numeric if c not in constant)
    encoding = Pipeline(stages=feature_stages(labels, spec, numeric=kept)).fit(train)
    rows = encoding.transform(train).select("features", "label").persist()
    models = [regressor(regParam=x).fit(rows) for x in penalties]
    rows.unpersist()
    return [FittedRegression(PipelineModel([*encoding.stages, x]), spec, labels, constant)
            for x in models]


def load_pipeline(path: str) -> PipelineModel:
    """Restore a saved pipeline once, for scoring."""
    return PipelineModel.load(path)


@dataclass
class PipelineScorer:
    """Scores rows with a fitted (or saved and reloaded) MLlib pipeline, on batches or streams.

    Rows the pipeline would fail on are set aside first, with the same reasons a registry model
    gives: a category it was not fitted on, or a null or NaN numeric feature.
    """

    pipeline: PipelineModel
    categorical_col: str
    category_labels: tuple[str, ...]
    numeric_cols: tuple[str, ...]

    @classmethod
    def load(cls, path: str, spec: RegressionSpec) -> "PipelineScorer":
        pipeline = load_pipeline(path)
        indexer = pipeline.stages[0]
        return cls(pipeline, spec.categorical, tuple(indexer.labels), tuple(spec.numeric))

    def reject_reason(self):
        known = F.coalesce(F.col(self.categorical_col).isin(*self.category_labels), F.lit(False))
        numbers = F.lit(True)
        for c in self.numeric_cols:
            numbers = numbers & is_number(F.col(c))
        return (F.when(~known, F.lit(UNSEEN_CATEGORY))
                .when(~numbers, F.lit(INVALID_FEATURE)))

    def score(self, df: DataFrame, prediction: str = "prediction") -> tuple[DataFrame, DataFrame]:
        """(scored rows with ``prediction``, rejected rows with ``reason``)."""
        tagged = df.withColumn("__reason", self.reject_reason())
        ok = tagged.where(F.col("__reason").isNull()).drop("__reason")
        out = self.pipeline.transform(ok)
        added = [c for c in out.columns if c not in ok.columns and c != "prediction"]
        scored = out.drop(*added).withColumnRenamed("prediction", prediction)
        rejected = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
        return scored, rejected
