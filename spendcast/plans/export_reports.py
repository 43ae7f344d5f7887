"""Jobs over raw CSV export lines: load, score, replay as messages, and train.

Each function takes a session and the folder holding the ``activity_export_lines`` table, a
table of (file_name, line_no, line) rows as ``read_export_files`` produces from text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.features import RegressionSpec
from spendcast.operators.linear_model import load_model
from spendcast.plans.publishing import to_messages
from spendcast.plans.training import train_and_evaluate
from spendcast.session import new_work_dir
from spendcast.sources.csv_export import (
    accepted_rows,
    read_export_files,
    rejected_lines,
    write_accepted,
)
from spendcast.sources.messages import Topic, write_messages
from spendcast.sources.tables import read_table

DEFAULT_MODEL_ID = 1002


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "activity_export_lines")


def load_activity_csv(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no and the typed columns of every accepted line.

    Accepted rows are written as a typed table and rejected lines, with a reason, to a
    quarantine table; the typed table is read back.
    """
    work = new_work_dir(spark, "csv_load")
    write_accepted(_lines(spark, folder), f"{work}/accepted", f"{work}/rejected")
    return spark.read.parquet(f"{work}/accepted")


def locate_rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no, line, reason: rejected lines of the export files under ``path``, each with
    the number that an editor shows for it, so that it can be mended at its source.

    Files may be of any size. Accepted rows are written as a typed table, with their line numbers.
    """
    work = new_work_dir(spark, "located_lines")
    write_accepted(read_export_files(spark, path), f"{work}/accepted", f"{work}/rejected")
    return spark.read.parquet(f"{work}/rejected")


def score_csv_export(spark: SparkSession, folder: str,
                     model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """file_name, line_no, prediction for accepted lines a registry model can score."""
    model = load_model(read_table(spark, folder, "saved_models"), model_id)
    scored, _ = model.score(accepted_rows(_lines(spark, folder)))
    return scored.select("file_name", "line_no", "prediction")


def csv_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no, value: accepted lines replayed as bare records to a message topic.

    The source file and line travel with each message; the topic folder is read back.
    """
    work = new_work_dir(spark, "csv_replay")
    lines = _lines(spark, folder)
    messages, _ = to_messages(accepted_rows(lines), provenance=("file_name", "line_no"))
    topic = Topic.files(f"{work}/messages")
    write_messages(messages, topic)
    rejected_lines(lines).write.mode("overwrite").parquet(f"{work}/rejected")
    return spark.read.parquet(topic.path).select("file_name", "line_no", "value")


def train_from_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """n_train, n_test, n_rejected, test_mse, test_rmse of the spend model trained from exports.

    Lines are parsed with the declared schema (malformed ones quarantined), split by a seeded
    hash of file name and line number, fitted, saved and evaluated as the table job is.
    """
    work = new_work_dir(spark, "csv_train")
    write_accepted(_lines(spark, folder), f"{work}/accepted", f"{work}/rejected")
    rows = spark.read.parquet(f"{work}/accepted")
    key = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    run = train_and_evaluate(rows, RegressionSpec(), key, f"{work}/model", 42)
    return run.summary()
