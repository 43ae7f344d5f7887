"""Row selection, keyed train/test split and categorical encoding for the spend regression."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.schema import CATEGORICAL_FEATURE, NUMERIC_FEATURES, SPEND_LABEL

TRAIN = "train"
TEST = "test"


@dataclass(frozen=True)
class RegressionSpec:
    """Which columns the regression predicts from and to."""

    label: str = SPEND_LABEL
    categorical: str = CATEGORICAL_FEATURE
    numeric: tuple[str, ...] = field(default=NUMERIC_FEATURES)

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.categorical, *self.numeric)


def is_number(c: Column) -> Column:
    """True when ``c`` is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def usable(df: DataFrame, spec: RegressionSpec, need_label: bool = True) -> DataFrame:
    """Rows that can enter a fit: label and numeric features not null or NaN, category not null."""
    cond = F.col(spec.categorical).isNotNull()
    for c in spec.numeric:
        cond = cond & is_number(F.col(c))
    if need_label:
        cond = is_number(F.col(spec.label)) & cond
    return df.where(cond)


def with_label(df: DataFrame, column: str, name: str = "label") -> DataFrame:
    """Add the regression target ``name`` as ``column`` cast to double."""
    return df.withColumn(name, F.col(column).cast("double"))


def split_threshold(train_fraction: float) -> str:
    """Hex prefix below which a hashed key falls into the training part."""
    return format(math.ceil(train_fraction * 2 ** 32), "08x")


def split_part(key: Column, seed: int = 42, train_fraction: float = 0.8) -> Column:
    """``'train'`` or ``'test'`` from a seeded MD5 of ``key``.

    The part depends only on the key, never on partitioning or row order, so repeated rows
    share a part and every run (and every engine) agrees on the split.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.when(F.substring(digest, 1, 8) < split_threshold(train_fraction), F.lit(TRAIN)) \
        .otherwise(F.lit(TEST))


def category_counts(train: DataFrame, column: str) -> DataFrame:
    """Categories of the training part with their row counts and 0-based frequency rank.

    Ranks follow descending count with ties broken by the category text in byte order, the
    order a frequency-sorted string indexer assigns. The ranking window runs over the already
    aggregated categories, one row each.
    """
    counts = train.groupBy(F.col(column).alias("category")).agg(F.count(F.lit(1)).alias("n_rows"))
    rank = Window.orderBy(F.col("n_rows").desc(), F.col("category").asc())
    ranked = counts.withColumn("category_index", (F.row_number().over(rank) - 1).cast("int"))
    last = F.max("category_index").over(Window.partitionBy(F.lit(1)))
    return ranked.withColumn("has_slot", F.col("category_index") < last)


def category_labels(train: DataFrame, column: str) -> list[str]:
    """Ordered category labels of the training part (one small row per category)."""
    rows = category_counts(train, column).orderBy("category_index").collect()
    return [r.category for r in rows]


def feature_stages(labels: list[str], spec: RegressionSpec,
                   numeric: tuple[str, ...] | None = None) -> list[Transformer]:
    """Indexer, one-hot encoder (last category without a slot) and assembler for ``spec``.

    A single category has no slot at all, so there is no encoder then.

    The indexer is built from ``labels`` so its order is exactly the training frequency order;
    unseen or null categories and null or NaN numbers raise, as in a default fitted pipeline.
    """
    index_col = f"{spec.categorical}_index"
    vec_col = f"{spec.categorical}_vec"
    indexer = StringIndexerModel.from_labels(
        labels, inputCol=spec.categorical, outputCol=index_col, handleInvalid="error")
    encoder = OneHotEncoder(inputCols=[index_col], outputCols=[vec_col], dropLast=True,
                            handleInvalid="error")
    slots = [vec_col] if len(labels) > 1 else []
    assembler = VectorAssembler(inputCols=[*slots, *(numeric or spec.numeric)],
                                outputCol="features", handleInvalid="error")
    return [indexer, *([encoder] if slots else []), assembler]
