"""Error metrics of predictions against labels."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_error(label: Column, prediction: Column) -> Column:
    """(label - prediction) squared, per row."""
    diff = label - prediction
    return diff * diff


def error_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                  by: list[str] | None = None) -> DataFrame:
    """Count, mean squared error and its square root in one pass (partial, then final, aggregate)."""
    se = squared_error(F.col(label), F.col(prediction))
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(se).alias("mse")]
    grouped = df.groupBy(*by) if by else df
    return grouped.agg(*aggs).withColumn("rmse", F.sqrt("mse"))


def evaluator_rmse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """The same RMSE computed by MLlib's regression evaluator (fails on an empty input)."""
    evaluator = RegressionEvaluator(metricName="rmse", labelCol=label, predictionCol=prediction)
    return evaluator.evaluate(df)
