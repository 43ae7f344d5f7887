"""Reports produced by running the stream jobs over the message topic.

Each function starts its stream job with an available-now trigger under a new folder in the
shared checkpoint root, waits until the topic is processed, and reads the sink back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions.event_time import utc_date
from spendcast.operators.features import RegressionSpec
from spendcast.operators.linear_model import load_model
from spendcast.operators.model_store import ModelStore
from spendcast.operators.offsets import covered_ranges, restart_plan, starting_offsets
from spendcast.operators.regression import PipelineScorer
from spendcast.plans.message_reports import message_topic
from spendcast.plans.training import train_and_evaluate
from spendcast.session import new_work_dir
from spendcast.sources.messages import Topic, write_messages
from spendcast.sources.tables import read_table
from spendcast.streaming import jobs, sinks

DEFAULT_MODEL_ID = 1002


def _model(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID):
    return load_model(read_table(spark, folder, "saved_models"), model_id)


def _ingest_paths(spark: SparkSession, name: str) -> jobs.IngestPaths:
    return jobs.IngestPaths.under(new_work_dir(spark, name))


def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet archive after ingesting the whole topic: key columns and six typed fields."""
    paths = _ingest_paths(spark, "ingest")
    sinks.supervise(jobs.start_ingest(spark, message_topic(folder), paths))
    return sinks.read_archive(spark, paths.archive, jobs.ARCHIVE_SCHEMA)


def ingest_partitioned_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The archive partitioned by the UTC date of each message's timestamp."""
    paths = _ingest_paths(spark, "ingest_by_day")
    sinks.supervise(jobs.start_ingest(spark, message_topic(folder), paths, partition_by_day=True))
    return sinks.read_archive(spark, paths.archive, jobs.DAY_ARCHIVE_SCHEMA)


def _resumed(spark: SparkSession, folder: str, name: str, score: bool) -> jobs.IngestPaths:
    paths = _ingest_paths(spark, name)
    commits = read_table(spark, folder, "ingest_commits")
    plan = restart_plan(read_table(spark, folder, "web_messages"), commits)
    _resume(spark, folder, paths, commits, plan, _model(spark, folder) if score else None)
    return paths


def _resume(spark: SparkSession, folder: str, paths: jobs.IngestPaths, commits: DataFrame,
            plan: DataFrame, model=None) -> None:
    """Append what ``commits`` don't cover, reading the topic from the offsets of ``plan`` on."""
    topic, ranges = message_topic(folder), covered_ranges(commits).persist()
    options = jobs.StreamOptions(starting_offsets=starting_offsets(plan))
    if model is None:
        queries = jobs.start_ingest(spark, topic, paths, options, committed_ranges=ranges)
    else:
        queries = jobs.start_ingest_and_score(spark, topic, model, paths, options,
                                              committed_ranges=ranges)
    try:
        sinks.supervise(queries)
    finally:
        ranges.unpersist()


def resume_from_stored_offsets(spark: SparkSession, folder: str,
                               paths: jobs.IngestPaths | None = None) -> DataFrame:
    """topic, partition, starting_offset, n_skipped, n_reread, n_new: where a restarted ingest begins
    to read each partition, and how many offsets that saves or reads again.

    The new messages are appended to the archive in ``paths`` (a new one by default).
    """
    commits = read_table(spark, folder, "ingest_commits")
    plan = restart_plan(read_table(spark, folder, "web_messages"), commits)
    plan = spark.createDataFrame(plan.collect(), plan.schema)  # a row per topic partition
    _resume(spark, folder, paths or _ingest_paths(spark, "resume_offsets"), commits, plan)
    return plan


def resume_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a restart appends: valid messages at offsets the stopped run did not commit."""
    paths = _resumed(spark, folder, "resume_ingest", score=False)
    return sinks.read_archive(spark, paths.archive, jobs.ARCHIVE_SCHEMA)


def resume_ingest_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions a restarted archive-and-score job appends for uncommitted messages."""
    paths = _resumed(spark, folder, "resume_score", score=True)
    return sinks.read_archive(spark, paths.predictions, jobs.PREDICTIONS_SCHEMA)


def _ingest_and_score(spark: SparkSession, folder: str, name: str) -> jobs.IngestPaths:
    paths = _ingest_paths(spark, name)
    model = _model(spark, folder)
    sinks.supervise(jobs.start_ingest_and_score(spark, message_topic(folder), model, paths))
    return paths


def ingest_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """topic, partition, offset, email, address, prediction from the prediction sink."""
    paths = _ingest_and_score(spark, folder, "ingest_score")
    return sinks.read_archive(spark, paths.predictions, jobs.PREDICTIONS_SCHEMA)


def unscorable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """topic, partition, offset, address, reason from the scoring stream's reject sink."""
    paths = _ingest_and_score(spark, folder, "ingest_score")
    return sinks.read_archive(spark, paths.unscorable, jobs.UNSCORABLE_SCHEMA)


PROMOTIONS = (("2026-03-01", 1001), ("2026-03-11", 1002), ("2026-03-21", 1004))


def score_across_promotions(spark: SparkSession, folder: str,
                            promotions: tuple[tuple[str, int], ...] = PROMOTIONS) -> DataFrame:
    """topic, partition, offset, email, model_id, prediction: the stream scored with the model that is
    in service on each message's UTC date.

    Messages come in order of date. Each of ``promotions`` (date, model_id) puts another model in
    service while the one stream runs. Messages from before the first have no prediction.
    """
    root = new_work_dir(spark, "promotions")
    topic, paths = Topic.files(f"{root}/messages"), jobs.IngestPaths.under(root)
    store, registry = ModelStore(spark, f"{root}/models"), read_table(spark, folder, "saved_models")
    messages, day = read_table(spark, folder, "web_messages"), utc_date(F.col("timestamp"))
    dates = [F.lit(date).cast("date") for date, _ in sorted(promotions)]
    write_messages(messages.where(day < dates[0]), topic)
    query = jobs.start_scoring_in_service(spark, topic, store, paths,
                                          jobs.StreamOptions(available_now=False))
    try:
        query.processAllAvailable()
        for k, (_, model_id) in enumerate(sorted(promotions)):
            store.promote(load_model(registry, model_id))
            until = day < dates[k + 1] if k + 1 < len(dates) else F.lit(True)
            write_messages(messages.where((day >= dates[k]) & until), topic)
            query.processAllAvailable()
    finally:
        query.stop()
    return sinks.read_archive(spark, paths.predictions, jobs.SERVED_SCHEMA)


def latest_activity_per_email(spark: SparkSession, folder: str) -> DataFrame:
    """Per email, its latest valid message's fields, last_seen and n_messages (stream state)."""
    root = new_work_dir(spark, "latest_per_email")
    q = jobs.start_latest_per_email(spark, message_topic(folder), f"{root}/changes",
                                    f"{root}/checkpoint")
    sinks.supervise([q])
    return sinks.latest_rows(spark, f"{root}/changes", ["email"])


def hourly_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """topic, window_start, n_messages, n_valid, n_emails per event-time hour."""
    root = new_work_dir(spark, "hourly_counts")
    q = jobs.start_hourly_counts(spark, message_topic(folder), f"{root}/changes",
                                 f"{root}/checkpoint")
    sinks.supervise([q])
    return jobs.hourly_counts(spark, f"{root}/changes")


def hourly_counts_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """topic, window_start, window_end, n_messages of hours closed by a one-hour watermark."""
    root = new_work_dir(spark, "hourly_watermark")
    q = jobs.start_watermarked_hourly_counts(spark, message_topic(folder), f"{root}/counts",
                                             f"{root}/checkpoint")
    sinks.supervise([q])
    return sinks.read_archive(spark, f"{root}/counts", jobs.WINDOW_COUNTS_SCHEMA)


def predicted_spend_by_country_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """address, window_start, n_scored, mean_prediction, max_prediction per event-time hour."""
    root = new_work_dir(spark, "spend_hourly")
    q = jobs.start_spend_by_country_hourly(spark, message_topic(folder), _model(spark, folder),
                                           f"{root}/changes", f"{root}/checkpoint")
    sinks.supervise([q])
    return sinks.latest_rows(spark, f"{root}/changes", ["address", "window_start"])


DELIVERED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()), T.StructField("prediction", T.DoubleType()),
])


def deliver_predictions_foreach(spark: SparkSession, folder: str) -> DataFrame:
    """Scored stream rows handed one at a time to a row writer; returns the delivered rows."""
    root = new_work_dir(spark, "foreach")
    model = _model(spark, folder)
    scored, _ = model.score(jobs.valid(jobs.decoded_stream(
        spark, message_topic(folder), jobs.StreamOptions())))
    writer = sinks.JsonLinesWriter(f"{root}/delivered", DELIVERED_SCHEMA.fieldNames())
    sinks.supervise([sinks.for_each(scored, writer, f"{root}/checkpoint")])
    return spark.read.schema(DELIVERED_SCHEMA).json(f"{root}/delivered/*.json")


def preview_scored_messages(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """Print each micro-batch's records and predictions; return the scored rows."""
    root = new_work_dir(spark, "preview")
    model = _model(spark, folder)
    scored, _ = model.score(jobs.valid(jobs.decoded_stream(
        spark, message_topic(folder), jobs.StreamOptions())))
    shown = scored.select("email", "address", "avg_session_length", "time_on_app",
                          "time_on_website", "length_of_membership", "prediction")
    sinks.supervise([sinks.preview(shown, f"{root}/checkpoint", rows)])
    q = sinks.archive(scored.select("topic", "partition", "offset", *shown.columns),
                      f"{root}/scored", f"{root}/checkpoint_scored")
    sinks.supervise([q])
    return sinks.read_archive(spark, f"{root}/scored", shown.schema)


def stream_pipeline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """topic, partition, offset, email, address, prediction: the message stream scored with the
    spend pipeline trained on the training table, saved, and loaded once before the stream."""
    root = new_work_dir(spark, "pipeline_scores")
    spec = RegressionSpec()
    train_and_evaluate(read_table(spark, folder, "activity_records"), spec, F.col("record_id"),
                       f"{root}/model", 42)
    scorer = PipelineScorer.load(f"{root}/model", spec)
    paths = jobs.IngestPaths.under(f"{root}/run")
    sinks.supervise(jobs.start_ingest_and_score(spark, message_topic(folder), scorer, paths))
    return sinks.read_archive(spark, paths.predictions, jobs.PREDICTIONS_SCHEMA)
