"""The training job: split, fit, save and evaluate the spend regression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.evaluation import squared_error
from spendcast.operators.features import (
    TEST,
    TRAIN,
    RegressionSpec,
    category_counts,
    split_part,
    usable,
    with_label,
)
from spendcast.operators.regression import FittedRegression, fit_regression


@dataclass
class TrainingRun:
    """A fitted model with the parts of the data it was fitted and evaluated on."""

    fitted: FittedRegression
    rows: DataFrame        # usable rows with ``label`` and ``part`` (persisted)
    train: DataFrame       # training part of ``rows``
    test_scored: DataFrame  # test rows of known categories, with ``prediction``
    test_rejected: DataFrame  # test rows whose category never occurs in training

    def summary(self) -> DataFrame:
        """One row: n_train, n_test, n_rejected, test_mse, test_rmse (null when n_test is 0).

        Computed as one aggregate over the union of the tagged rows and the squared errors, so
        a single job produces all five numbers.
        """
        return summarize(self.rows, self.test_scored, self.fitted.labels, self.fitted.spec)

    def release(self) -> None:
        self.rows.unpersist()


def summarize(rows: DataFrame, scored: DataFrame, labels: list[str],
              spec: RegressionSpec) -> DataFrame:
    known = F.coalesce(F.col(spec.categorical).isin(*labels), F.lit(False))
    counts = rows.select(
        (F.col("part") == TRAIN).alias("is_train"),
        ((F.col("part") == TEST) & ~known).alias("is_rejected"),
        F.lit(None).cast("double").alias("se"))
    errors = scored.select(F.lit(False).alias("is_train"), F.lit(False).alias("is_rejected"),
                           squared_error(F.col("label"), F.col("prediction")).alias("se"))
    return counts.unionByName(errors).agg(
        F.count_if("is_train").alias("n_train"),
        F.count("se").alias("n_test"),
        F.count_if("is_rejected").alias("n_rejected"),
        F.avg("se").alias("test_mse"),
    ).withColumn("test_rmse", F.sqrt("test_mse"))


def train_and_evaluate(df: DataFrame, spec: RegressionSpec, split_key: Column,
                       model_path: str | None = None, seed: int = 42,
                       train_fraction: float = 0.8, need_label: bool = True) -> TrainingRun:
    """Fit on the keyed training part, save the model, and score the known-category test rows.

    Rows are split by a seeded hash of ``split_key``, so copies of a row share a part and the
    split does not depend on partitioning. The tagged rows are persisted (memory, then disk)
    because the category count, the constant-column check, the fit, the test scoring and the
    summary all read them; a lost executor's blocks are recomputed from the source.
    """
    rows = with_label(usable(df, spec, need_label), spec.label).withColumn(
        "part", split_part(split_key, seed, train_fraction)).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("part") == TRAIN)
    fitted = fit_regression(train, spec)
    if model_path:
        fitted.save(model_path)
    known = F.coalesce(F.col(spec.categorical).isin(*fitted.labels), F.lit(False))
    test = rows.where(F.col("part") == TEST)
    scored = fitted.transform(test.where(known))
    rejected = test.where(~known)
    return TrainingRun(fitted, rows, train, scored, rejected)


def index_categories(df: DataFrame, spec: RegressionSpec, split_key: Column,
                     seed: int = 42) -> DataFrame:
    """address, n_rows, category_index, has_slot over the usable training rows."""
    rows = usable(df, spec).where(split_part(split_key, seed) == TRAIN)
    return category_counts(rows, spec.categorical).select(
        F.col("category").alias(spec.categorical), "n_rows", "category_index", "has_slot")
