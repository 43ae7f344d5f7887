"""Reports over the training table: validation, split, encoding, fit, evaluation and scoring.

Each function takes a session and the folder holding the tables and returns a DataFrame. Jobs
that save a model write it under a new folder in the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.evaluation import error_metrics, squared_error
from spendcast.operators.evaluation import evaluator_rmse as mllib_rmse
from spendcast.operators.features import (
    TEST,
    TRAIN,
    RegressionSpec,
    category_labels,
    feature_stages,
    is_number,
    split_part,
    usable,
)
from spendcast.operators.linear_model import load_all_models, load_model
from spendcast.operators.regression import load_pipeline
from spendcast.plans.training import index_categories, train_and_evaluate
from spendcast.schema import NUMERIC_FEATURES, SPEND_LABEL
from spendcast.session import new_work_dir
from spendcast.sources.tables import read_table

SPEND = RegressionSpec()
SEED = 42
DEFAULT_MODEL_ID = 1002


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "activity_records")


def _record_key() -> F.Column:
    return F.col("record_id")


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, part, n_copies: every record's part under the seeded keyed 80/20 split."""
    return (_records(spark, folder).groupBy("record_id").agg(F.count(F.lit(1)).alias("n_copies"))
            .select("record_id", split_part(_record_key(), SEED).alias("part"), "n_copies"))


def validate_activity_records(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, reason, n_copies for every record that cannot enter the spend fit."""
    numbers = [F.col(c) for c in NUMERIC_FEATURES]
    null_feature = F.lit(False)
    nan_feature = F.lit(False)
    for c in numbers:
        null_feature = null_feature | c.isNull()
        nan_feature = nan_feature | F.coalesce(F.isnan(c.cast("double")), F.lit(False))
    spend = F.col(SPEND_LABEL)
    reason = (F.when(spend.isNull(), F.lit("null_label"))
              .when(F.isnan(spend), F.lit("nan_label"))
              .when(F.col("address").isNull(), F.lit("null_address"))
              .when(null_feature, F.lit("null_feature"))
              .when(nan_feature, F.lit("nan_feature")))
    return (_records(spark, folder).select("record_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("record_id", "reason").agg(F.count(F.lit(1)).alias("n_copies")))


def index_categories_report(spark: SparkSession, folder: str) -> DataFrame:
    """address, n_rows, category_index, has_slot of the training part."""
    return index_categories(_records(spark, folder), SPEND, _record_key(), SEED)


def one_hot_features(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, features: one-hot slots then the four numbers, for usable known-category rows."""
    rows = usable(_records(spark, folder), SPEND)
    labels = category_labels(rows.where(split_part(_record_key(), SEED) == TRAIN), SPEND.categorical)
    known = rows.where(F.col(SPEND.categorical).isin(*labels))
    out = Pipeline(stages=feature_stages(labels, SPEND)).fit(known).transform(known)
    return out.select("record_id", vector_to_array("features").alias("features"))


def _spend_run(spark: SparkSession, folder: str, df: DataFrame | None = None,
               spec: RegressionSpec = SPEND, need_label: bool = True):
    df = df if df is not None else _records(spark, folder)
    return train_and_evaluate(df, spec, _record_key(), new_work_dir(spark, "spend_model"), SEED,
                              need_label=need_label)


def _terms(spark: SparkSession, run) -> DataFrame:
    return spark.createDataFrame(run.fitted.terms(), "feature string, weight double")


def train_and_evaluate_report(spark: SparkSession, folder: str) -> DataFrame:
    """n_train, n_test, n_rejected, test_mse, test_rmse of the spend model (model saved)."""
    return _spend_run(spark, folder).summary()


def fit_regression_weights(spark: SparkSession, folder: str) -> DataFrame:
    """feature, weight: fitted slot weights, numeric weights and the intercept (model saved)."""
    return _terms(spark, _spend_run(spark, folder))


def fit_with_constant_column(spark: SparkSession, folder: str) -> DataFrame:
    """feature, weight when website time is 38.0 in every row, so one feature is constant."""
    df = _records(spark, folder).withColumn("time_on_website", F.lit(38.0))
    return _terms(spark, _spend_run(spark, folder, df))


def evaluate_distinct_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """n_test_records, n_rejected_records, test_mse, test_rmse over distinct test records."""
    run = _spend_run(spark, folder)
    labels = run.fitted.labels
    test = run.rows.where(F.col("part") == TEST).dropDuplicates(["record_id"])
    known = F.coalesce(F.col(SPEND.categorical).isin(*labels), F.lit(False))
    scored = run.fitted.transform(test.where(known)).select(
        F.lit(False).alias("rejected"), squared_error(F.col("label"), F.col("prediction")).alias("se"))
    rejected = test.where(~known).select(F.lit(True).alias("rejected"),
                                         F.lit(None).cast("double").alias("se"))
    return scored.unionByName(rejected).agg(
        F.count("se").alias("n_test_records"),
        F.count_if("rejected").alias("n_rejected_records"),
        F.avg("se").alias("test_mse"),
    ).withColumn("test_rmse", F.sqrt("test_mse"))


def error_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """address, n_test, test_rmse, mean_error of the spend model's scored test rows."""
    run = _spend_run(spark, folder)
    residual = F.col("label") - F.col("prediction")
    return run.test_scored.groupBy(SPEND.categorical).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(residual * residual)).alias("test_rmse"),
        F.avg(residual).alias("mean_error"))


def residual_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, address, label, prediction, residual of test rows missed by > 3 test RMSE."""
    run = _spend_run(spark, folder)
    rmse = run.summary().first()["test_rmse"]
    residual = F.col("label") - F.col("prediction")
    out = run.test_scored.select("record_id", SPEND.categorical, "label", "prediction",
                                 residual.alias("residual"))
    if rmse is None:
        return out.where(F.lit(False))
    return out.where(F.abs("residual") > F.lit(3.0 * rmse))


def train_reference_parity(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, label, prediction when membership is both the label and a feature."""
    spec = RegressionSpec(label="length_of_membership")
    run = _spend_run(spark, folder, spec=spec)
    return run.test_scored.select("record_id", "label", "prediction")


def score_with_saved_model(spark: SparkSession, folder: str,
                           model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """record_id, prediction for every record a registry model can score (repeats kept)."""
    scored, _ = score_records(spark, folder, model_id)
    return scored.select("record_id", "prediction")


def score_records(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID):
    """(scored records with ``prediction``, rejected records with ``reason``)."""
    model = load_model(read_table(spark, folder, "saved_models"), model_id)
    return model.score(_records(spark, folder))


def evaluate_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """model_id, n_scored, n_rejected, mse, rmse of every registered model, in one table scan.

    Each model contributes its own conditional aggregates to a single aggregation over the
    records, and the per-model results are then unpivoted to one row per model.
    """
    models = load_all_models(read_table(spark, folder, "saved_models"))
    records = _records(spark, folder)
    aggs, rows = [], []
    for i, m in enumerate(models):
        label = F.col(m.label_col).cast("double")
        candidate = is_number(label)
        ok = candidate & m.scorable()
        se = squared_error(label, m.prediction())
        aggs += [F.count_if(ok).alias(f"s{i}"), F.count_if(candidate & ~ok).alias(f"r{i}"),
                 F.avg(F.when(ok, se)).alias(f"m{i}")]
        rows.append(F.struct(F.lit(m.model_id).cast("long").alias("model_id"),
                             F.col(f"s{i}").alias("n_scored"), F.col(f"r{i}").alias("n_rejected"),
                             F.col(f"m{i}").alias("mse")))
    return (records.agg(*aggs).select(F.inline(F.array(*rows)))
            .withColumn("rmse", F.sqrt("mse")))


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, label, prediction, reloaded_prediction for the scored test rows.

    The fitted pipeline is saved, loaded back from its folder and used to score the same rows;
    both predictions come from one pass over the test rows.
    """
    run = _spend_run(spark, folder)
    path = new_work_dir(spark, "round_trip_model")
    run.fitted.save(path)
    reloaded = load_pipeline(path)
    first = run.test_scored.select("record_id", "label", SPEND.categorical, *SPEND.numeric,
                                   F.col("prediction").alias("first_prediction"))
    again = reloaded.transform(first)
    return again.select("record_id", "label", F.col("first_prediction").alias("prediction"),
                        F.col("prediction").alias("reloaded_prediction"))


def evaluator_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """n_test, test_rmse and evaluator_rmse: the held-out RMSE by formula and by MLlib's
    regression evaluator, which must agree."""
    run = _spend_run(spark, folder)
    metrics = error_metrics(run.test_scored)
    by_evaluator = mllib_rmse(run.test_scored) if run.test_scored.take(1) else None
    return metrics.select(F.col("n").alias("n_test"), F.col("rmse").alias("test_rmse"),
                          F.lit(by_evaluator).cast("double").alias("evaluator_rmse"))
