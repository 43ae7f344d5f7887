"""Linear spend models held as plain parameters, scored with column expressions.

A model is its category labels (in index order; the last one has no one-hot slot), one weight
per slot, one weight per numeric column and an intercept. Scoring is a projection, so it runs
inside code generation on batches and streams alike, needs no shuffle, and reads the model only
once, when the expression is built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.features import is_number

UNSEEN_CATEGORY = "unseen_category"
INVALID_FEATURE = "invalid_feature"


@dataclass(frozen=True)
class LinearModel:
    label_col: str
    categorical_col: str
    category_labels: tuple[str, ...]
    numeric_cols: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    model_id: int | None = None

    def __post_init__(self):
        expected = len(self.category_labels) - 1 + len(self.numeric_cols)
        if len(self.weights) != expected:
            raise ValueError(f"model has {len(self.weights)} weights, expected {expected}")

    @classmethod
    def from_row(cls, row) -> "LinearModel":
        return cls(
            label_col=row["label_col"],
            categorical_col=row["categorical_col"],
            category_labels=tuple(row["category_labels"]),
            numeric_cols=tuple(row["numeric_cols"]),
            weights=tuple(float(w) for w in row["weights"]),
            intercept=float(row["intercept"]),
            model_id=row["model_id"],
        )

    @property
    def slot_weights(self) -> tuple[float, ...]:
        return self.weights[: len(self.category_labels) - 1]

    @property
    def numeric_weights(self) -> tuple[float, ...]:
        return self.weights[len(self.category_labels) - 1:]

    def known_category(self, prefix: str = "") -> Column:
        return F.coalesce(F.col(prefix + self.categorical_col).isin(*self.category_labels),
                          F.lit(False))

    def valid_numbers(self, prefix: str = "") -> Column:
        cond = F.lit(True)
        for c in self.numeric_cols:
            cond = cond & is_number(F.col(prefix + c))
        return cond

    def scorable(self, prefix: str = "") -> Column:
        return self.known_category(prefix) & self.valid_numbers(prefix)

    def reject_reason(self, prefix: str = "") -> Column:
        """``unseen_category``, else ``invalid_feature``, else null for a scorable row."""
        return (F.when(~self.known_category(prefix), F.lit(UNSEEN_CATEGORY))
                .when(~self.valid_numbers(prefix), F.lit(INVALID_FEATURE)))

    def prediction(self, prefix: str = "") -> Column:
        """intercept + slot weight of the category + numeric weights times values, in that order."""
        category = F.col(prefix + self.categorical_col)
        slot = F.lit(0.0)
        for label, weight in reversed(list(zip(self.category_labels, self.slot_weights))):
            slot = F.when(category == F.lit(label), F.lit(weight)).otherwise(slot)
        total = F.lit(self.intercept) + slot
        for c, weight in zip(self.numeric_cols, self.numeric_weights):
            total = total + F.lit(weight) * F.col(prefix + c).cast("double")
        return total

    def score(self, df: DataFrame, prediction: str = "prediction") -> tuple[DataFrame, DataFrame]:
        """(scored rows with ``prediction``, rejected rows with ``reason``)."""
        tagged = df.withColumn("__reason", self.reject_reason())
        scored = tagged.where(F.col("__reason").isNull()).drop("__reason") \
            .withColumn(prediction, self.prediction())
        rejected = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
        return scored, rejected


def load_model(models: DataFrame, model_id: int) -> LinearModel:
    """Read one model's parameters from a registry table, once, on the driver."""
    rows = models.where(F.col("model_id") == model_id).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"model {model_id} is not in the registry exactly once")
    return LinearModel.from_row(rows[0])


def load_all_models(models: DataFrame) -> list[LinearModel]:
    """Every model of a registry table, ordered by id (the registry holds one row per model)."""
    return [LinearModel.from_row(r) for r in models.orderBy("model_id").collect()]
