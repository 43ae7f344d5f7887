"""Batch reports over the message topic, the offset log and the model registry.

Each function takes a session and the folder holding the tables and returns a DataFrame. The
topic is the ``web_messages`` table read as a folder of message files; the archived form of a
message (one row per distinct topic, partition and offset with a valid value) is derived from it
exactly as the ingest stream derives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.operators import messages as M
from spendcast.operators import offsets as O
from spendcast.operators.features import RegressionSpec, is_number
from spendcast.operators.linear_model import load_model
from spendcast.plans.publishing import publish_records
from spendcast.plans.training import train_and_evaluate
from spendcast.schema import RECORD_COLUMNS, SPEND_LABEL
from spendcast.session import new_work_dir
from spendcast.sources.messages import Topic, read_messages
from spendcast.sources.tables import read_table

DEFAULT_MODEL_ID = 1002


def message_topic(folder: str) -> Topic:
    """The ``web_messages`` table of ``folder`` as a topic of message files."""
    return Topic.files(f"{folder.rstrip('/')}/web_messages.parquet")


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, message_topic(folder))


def archived(spark: SparkSession, folder: str) -> DataFrame:
    """Archived messages with their timestamp."""
    return M.archive_rows(envelopes(spark, folder), extra=("timestamp",))


def _models(spark: SparkSession, folder: str):
    return read_table(spark, folder, "saved_models")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The six fields of every valid envelope row, repeats kept."""
    return M.decode_messages(envelopes(spark, folder))


def decode_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """topic, outcome, n_messages per decoding outcome."""
    return M.decode_error_summary(envelopes(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """topic, partition, offset, reason, value_length of undecodable messages.

    The quarantine, with the raw bytes, is written to its own folder and read back.
    """
    path = new_work_dir(spark, "quarantine") + "/messages"
    M.quarantine_rows(envelopes(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("value")


def reencode_archive_messages(spark: SparkSession, folder: str) -> DataFrame:
    """topic, partition, offset, value: archived rows encoded back into bare records."""
    return M.reencode(archived(spark, folder))


def dedupe_resent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """topic, partition, offset, email, n_copies per group of re-sent messages."""
    return M.resent_groups(envelopes(spark, folder))


def duplicate_payload_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.duplicate_payload_report(envelopes(spark, folder))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.late_messages(envelopes(spark, folder))


def activity_per_email(spark: SparkSession, folder: str) -> DataFrame:
    return M.activity_per_email(archived(spark, folder))


def approx_distinct_emails_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return M.approx_distinct_emails_per_day(archived(spark, folder))


def approx_heavy_senders(spark: SparkSession, folder: str) -> DataFrame:
    return M.approx_heavy_senders(archived(spark, folder))


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return M.approx_session_quantiles(archived(spark, folder))


def audit_commit_log(spark: SparkSession, folder: str) -> DataFrame:
    return O.audit_commits(read_table(spark, folder, "ingest_commits"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return O.consumer_lag(envelopes(spark, folder).select("topic", "partition", "offset"),
                          read_table(spark, folder, "ingest_commits"))


def compare_model_versions(spark: SparkSession, folder: str, model_a: int = 1002,
                           model_b: int = 1004) -> DataFrame:
    """address, n_scored, mean_diff, max_abs_diff of model b minus model a on the archive."""
    registry = _models(spark, folder)
    return M.both_models_score(archived(spark, folder), load_model(registry, model_a),
                               load_model(registry, model_b))


def latest_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the per-email latest activity."""
    return M.latest_per_email(archived(spark, folder))


def top_predicted_spenders(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID,
                           n: int = 100) -> DataFrame:
    """rank, email, prediction: the ``n`` senders with the highest predicted spend.

    A global top-n: each task keeps its best ``n`` rows and only those are merged; ranks are
    numbered over the final ``n`` rows.
    """
    model = load_model(_models(spark, folder), model_id)
    scored, _ = model.score(latest_activity(spark, folder))
    top = scored.orderBy(F.col("prediction").desc(), F.col("email").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("prediction").desc(), F.col("email").asc()))
    return top.select(rank.cast("int").alias("rank"), "email", "prediction")


def train_from_archive_joined_labels(spark: SparkSession, folder: str) -> DataFrame:
    """n_train, n_test, n_rejected, test_mse, test_rmse of a spend model fitted on each sender's
    latest streamed activity, labelled with spend from the sender's newest training record."""
    records = read_table(spark, folder, "activity_records")
    spend = F.col(SPEND_LABEL)
    labels = (records.where(F.col("email").isNotNull() & is_number(spend))
              .groupBy("email").agg(F.max_by(spend, F.col("record_id")).alias(SPEND_LABEL)))
    rows = latest_activity(spark, folder).join(labels, "email")
    run = train_and_evaluate(rows, RegressionSpec(), F.col("email"),
                             new_work_dir(spark, "archive_spend_model"), 42)
    return run.summary()


def upsert_customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest streamed activity into profiles built from the training records.

    Base profiles are each email's newest record. An email with streamed activity takes its
    fields and ``updated_at`` from it (source 'message'); others keep the record (source
    'record'); spend always comes from the record. The merged table is written and read back;
    merging the same updates again yields the same table.
    """
    records = read_table(spark, folder, "activity_records").where(F.col("email").isNotNull())
    fields = [c for c in RECORD_COLUMNS[1:]] + [SPEND_LABEL]
    base = records.groupBy("email").agg(
        F.max_by(F.struct(*fields), F.col("record_id")).alias("r")).select(
        "email", *[F.col(f"r.{c}").alias(c) for c in fields])
    updates = latest_activity(spark, folder)
    merged = merge_profiles(base, updates)
    path = new_work_dir(spark, "profiles") + "/profiles"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_profiles(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Full outer join on email: updated rows take message fields, new emails are inserted."""
    u = updates.select("email", *[F.col(c).alias("u_" + c) for c in RECORD_COLUMNS[1:]],
                       F.col("last_seen").alias("u_last_seen"))
    p = profiles.select("email", *[F.col(c).alias("p_" + c) for c in RECORD_COLUMNS[1:]],
                        F.col(SPEND_LABEL).alias("p_spend"))
    joined = p.join(u, "email", "full_outer")
    has_update = F.col("u_last_seen").isNotNull()
    cols = [F.when(has_update, F.col("u_" + c)).otherwise(F.col("p_" + c)).alias(c)
            for c in RECORD_COLUMNS[1:]]
    return joined.select(
        "email", *cols, F.col("p_spend").alias(SPEND_LABEL),
        F.when(has_update, F.col("u_last_seen")).alias("updated_at"),
        F.when(has_update, F.lit("message")).otherwise(F.lit("record")).alias("source"))


def publish_activity(spark: SparkSession, folder: str) -> DataFrame:
    """key, value: the training table published as keyless bare records to a message topic.

    Rows are conformed to the record schema; rows with a null field are set aside with a
    reason. The messages are written to a new topic folder and read back.
    """
    work = new_work_dir(spark, "published_topic")
    topic = Topic.files(f"{work}/messages")
    publish_records(read_table(spark, folder, "activity_records"), topic, f"{work}/rejected")
    return read_messages(spark, topic).select("key", "value")


def resume_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Archived rows whose offsets the stopped run has not committed (batch form)."""
    ranges = O.covered_ranges(read_table(spark, folder, "ingest_commits"))
    return O.uncommitted(M.archive_rows(envelopes(spark, folder)), ranges)


def unscorable_messages_batch(spark: SparkSession, folder: str,
                              model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """topic, partition, offset, address, reason for archived messages a model cannot score."""
    model = load_model(_models(spark, folder), model_id)
    _, rejected = model.score(M.archive_rows(envelopes(spark, folder)))
    return rejected.select("topic", "partition", "offset", "address", "reason")
