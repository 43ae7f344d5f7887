"""Reports that follow a model in service: its errors, its input, and whether to replace it.

Each function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.event_time import utc_date
from spendcast.operators.evaluation import squared_error
from spendcast.operators.features import (
    TRAIN,
    RegressionSpec,
    is_number,
    split_part,
    usable,
    with_label,
)
from spendcast.operators.linear_model import load_model
from spendcast.operators.model_store import ModelStore
from spendcast.operators.regression import fit_penalties, fit_regression
from spendcast.plans.message_reports import archived
from spendcast.plans.training import train_and_evaluate
from spendcast.schema import SPEND_LABEL
from spendcast.session import new_work_dir
from spendcast.sources.tables import read_table

SPEND = RegressionSpec()


def retrain_and_promote(spark: SparkSession, folder: str, model_id: int = 1004,
                        store: ModelStore | None = None) -> DataFrame:
    """model_id, n_test, current_rmse, candidate_rmse, promoted: a new spend model against the one
    in service, on held-out rows that both can score.

    In service is the model of ``store`` (by default a new store), or the registered model while the
    store is empty. A candidate with the lower error takes its place there; with a tie, or no row to
    compare, nothing changes.
    """
    store = store or ModelStore(spark, new_work_dir(spark, "models"))
    current = store.in_service() or load_model(read_table(spark, folder, "saved_models"), model_id)
    run = train_and_evaluate(read_table(spark, folder, "activity_records"), SPEND,
                             F.col("record_id"), seed=42)
    errors = run.test_scored.where(current.known_category()).select(
        squared_error(F.col("label"), current.prediction()).alias("current"),
        squared_error(F.col("label"), F.col("prediction")).alias("candidate"))
    n_test, current_rmse, candidate_rmse = errors.agg(
        F.count(F.lit(1)), F.sqrt(F.avg("current")), F.sqrt(F.avg("candidate"))).first()
    promoted = n_test > 0 and candidate_rmse < current_rmse
    if promoted:
        store.promote(replace(run.fitted.linear_model(), model_id=model_id))
    run.release()
    return spark.createDataFrame(
        [(model_id, n_test, current_rmse, candidate_rmse, promoted)],
        "model_id long, n_test long, current_rmse double, candidate_rmse double, promoted boolean")


def tune_spend_regression(spark: SparkSession, folder: str,
                          penalties: tuple[float, ...] = (0.0, 1.0, 10.0, 100.0),
                          store: ModelStore | None = None) -> DataFrame:
    """reg_param, n_validation, validation_rmse, best: the spend model fitted with each penalty on its
    weights, and how well it predicts a fifth of the training part that was held out.

    The model is then fitted on the whole training part with the best penalty (the smallest of equal
    ones) and put in service in ``store`` (by default a new one).
    """
    train = with_label(usable(read_table(spark, folder, "activity_records"), SPEND), SPEND.label) \
        .where(split_part(F.col("record_id"), 42) == TRAIN) \
        .withColumn("part", split_part(F.col("record_id"), 43)).persist()
    penalties = tuple(sorted(penalties))
    models = [x.linear_model() for x in fit_penalties(train.where(F.col("part") == TRAIN), SPEND,
                                                      penalties)]
    errors = train.where((F.col("part") != TRAIN) & models[0].known_category()).agg(
        F.count(F.lit(1)), *[F.sqrt(F.avg(squared_error(F.col("label"), x.prediction())))
                             for x in models]).first()
    best = min(range(len(penalties)), key=lambda k: errors[k + 1]) if errors[0] else None
    fitted = fit_regression(train, SPEND, regParam=penalties[best or 0])
    path = new_work_dir(spark, "tuned_model")
    fitted.save(path)
    (store or ModelStore(spark, new_work_dir(spark, "models"))).promote(fitted.linear_model(), path)
    train.unpersist()
    return spark.createDataFrame(
        [(x, errors[0], errors[k + 1], k == best) for k, x in enumerate(penalties)],
        "reg_param double, n_validation long, validation_rmse double, best boolean")


def live_prediction_error(spark: SparkSession, folder: str, model_id: int = 1002) -> DataFrame:
    """day, n_scored, n_matched, rmse, mean_error of the predictions on the message stream, against
    the spend on each sender's newest training record.

    Predictions are summed up per day and sender (count, mean and variance give the squared error
    around any spend), so a sender of very many messages reaches the join as one row a day.
    """
    model = load_model(read_table(spark, folder, "saved_models"), model_id)
    scored, _ = model.score(archived(spark, folder))
    senders = scored.groupBy(utc_date(F.col("timestamp")).alias("day"), "email").agg(
        F.count(F.lit(1)).alias("n"), F.avg("prediction").alias("mean"),
        F.var_pop("prediction").alias("variance"))
    spend = F.col(SPEND_LABEL)
    actual = read_table(spark, folder, "activity_records") \
        .where(F.col("email").isNotNull() & is_number(spend)) \
        .groupBy("email").agg(F.max_by(spend, F.col("record_id")).alias("actual"))
    error, matched = F.col("actual") - F.col("mean"), F.col("actual").isNotNull()
    days = senders.join(actual, "email", "left").groupBy("day").agg(
        F.sum("n").alias("n_scored"),
        F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).alias("n_matched"),
        F.sum(F.col("n") * (F.col("variance") + error * error)).alias("squared"),
        F.sum(F.col("n") * error).alias("error"))
    some = F.col("n_matched") > 0
    return days.select("day", "n_scored", "n_matched",
                       F.when(some, F.sqrt(F.col("squared") / F.col("n_matched"))).alias("rmse"),
                       F.when(some, F.col("error") / F.col("n_matched")).alias("mean_error"))


def _numeric_moments(rows: DataFrame) -> DataFrame:
    """feature, mean, stddev (0 only where all values are equal) of each numeric feature."""
    aggregates = [f(F.col(c).cast("double")).alias(f"{name}_{c}") for c in SPEND.numeric
                  for name, f in (("mean", F.avg), ("std", F.stddev_pop), ("min", F.min),
                                  ("max", F.max))]

    def moments(c: str) -> Column:
        stddev = F.when(F.col(f"min_{c}") == F.col(f"max_{c}"), 0.0).otherwise(F.col(f"std_{c}"))
        return F.struct(F.lit(c).alias("feature"), F.col(f"mean_{c}").alias("mean"),
                        stddev.alias("stddev"))

    return rows.agg(*aggregates).select(F.inline(F.array(*[moments(c) for c in SPEND.numeric])))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """feature, train_mean, train_stddev, stream_mean, shift: how far each model feature has moved
    in the message stream, in standard deviations of the training table.

    Features are the four numbers and one indicator for every address on either side.
    """
    train = usable(read_table(spark, folder, "activity_records"), SPEND)
    stream = usable(archived(spark, folder), SPEND, need_label=False)
    numbers = _numeric_moments(train).withColumnsRenamed({"mean": "train_mean",
                                                          "stddev": "train_stddev"}) \
        .join(_numeric_moments(stream).select("feature", F.col("mean").alias("stream_mean")),
              "feature")

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("address").agg(F.count(F.lit(1)).alias(name))

    both = counted(train, "n_train").join(counted(stream, "n_stream"), "address", "full_outer")
    totals = both.agg(F.sum("n_train").alias("all_train"), F.sum("n_stream").alias("all_stream"))
    # One row of totals beside every address.
    shares = both.join(F.broadcast(totals)).select(
        F.concat(F.lit("address="), F.col("address")).alias("feature"),
        (F.coalesce("n_train", F.lit(0)) / F.col("all_train")).alias("train_mean"),
        (F.coalesce("n_stream", F.lit(0)) / F.col("all_stream")).alias("stream_mean"))
    share = F.col("train_mean")
    features = numbers.unionByName(shares.withColumn("train_stddev", F.sqrt(share * (1 - share))))
    return features.select(
        "feature", "train_mean", "train_stddev", "stream_mean",
        F.when(F.col("train_stddev") > 0, (F.col("stream_mean") - share) / F.col("train_stddev"))
        .alias("shift"))
