"""Stream jobs: ingest a topic into an archive, score it, and keep per-key state.

Each job reads the topic as a stream (Kafka or message files), drops replayed envelope rows
with the state store, decodes values, and writes to its outputs with its own checkpoint. With ``available_now`` a run
processes everything currently on the topic in micro-batches and stops; a later run with the
same checkpoints resumes where it stopped and adds only new messages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendcast.functions.avro_binary import VALID_OUTCOMES, decode_records, record_fields
from spendcast.functions.event_time import utc_date, utc_hour
from spendcast.operators.linear_model import LinearModel
from spendcast.operators.model_store import ModelStore
from spendcast.operators.offsets import uncommitted
from spendcast.operators.regression import PipelineScorer
from spendcast.schema import (
    ENVELOPE_SCHEMA,
    MESSAGE_KEY,
    RECORD_AVRO_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
)
from spendcast.sources.messages import Topic, distinct_messages, read_messages
from spendcast.streaming import sinks
from spendcast.streaming.delivery import Delivery

KEY = list(MESSAGE_KEY)
UNDECODABLE = "message that cannot be decoded"
NO_MODEL = "no_model_in_service"

# Columns of each output folder, to read it with sinks.read_archive.
KEY_SCHEMA = StructType([ENVELOPE_SCHEMA[name] for name in KEY])
ARCHIVE_SCHEMA = StructType(KEY_SCHEMA.fields + RECORD_SCHEMA.fields)
DAY_ARCHIVE_SCHEMA = StructType(
    KEY_SCHEMA.fields + StructType().add("timestamp", "timestamp").add("event_date", "date").fields
    + RECORD_SCHEMA.fields)
QUARANTINE_SCHEMA = StructType(KEY_SCHEMA.fields + StructType().add("reason", "string")
                               .add("value_length", "integer").add("value", "binary").fields)
PREDICTIONS_SCHEMA = StructType(KEY_SCHEMA.fields + StructType().add("email", "string")
                                .add("address", "string").add("prediction", "double").fields)
SERVED_SCHEMA = StructType(KEY_SCHEMA.fields + StructType().add("email", "string")
                           .add("model_id", "long").add("prediction", "double").fields)
UNSCORABLE_SCHEMA = StructType(KEY_SCHEMA.fields + StructType().add("address", "string")
                               .add("reason", "string").fields)
WINDOW_COUNTS_SCHEMA = StructType().add("topic", "string").add("window_start", "timestamp") \
    .add("window_end", "timestamp").add("n_messages", "long")


@dataclass
class StreamOptions:
    """How a stream job reads the topic and drops replayed envelope rows.

    ``dedupe`` is ``"ranges"`` (exact, for jobs that write archives: the offsets received are kept as
    merged ranges), ``"state"`` (exact: every key seen is kept in the state store), ``"horizon"``
    (keys are kept only until the event-time watermark passes them by ``dedupe_horizon``, so
    state stays bounded; a replay older than that is archived again), or ``"none"`` (for a
    source whose offsets are unique by construction, such as Kafka read through checkpoints). By
    default it is ``"none"`` for Kafka; for message files it is ``"ranges"`` in jobs that write
    archives and ``"state"`` in others.

    ``schemas`` are the Avro schemas of the messages, newest first. ``on_invalid`` says what becomes
    of a message that fits none: ``"reject"`` sets it aside with a reason, ``"fail"`` fails the job.

    ``stop_before`` is a micro-batch id at which an ingest job stops, for a restart to go on with.
    """

    available_now: bool = True
    processing_time: str | None = None
    max_per_trigger: int | None = None
    starting_offsets: str | dict[str, dict[int, int]] = "earliest"
    dedupe: str | None = None
    dedupe_horizon: str = "7 days"
    schemas: tuple[str, ...] = (RECORD_AVRO_SCHEMA,)
    on_invalid: str = "reject"
    stop_before: int | None = None

    @property
    def archive_schema(self) -> StructType:
        """Key columns and the fields of all schemas."""
        found = StructType(list(KEY_SCHEMA.fields))
        for name, kind in {k: v for x in self.schemas for k, v in record_fields(x).items()}.items():
            found = found.add(name, "integer" if kind == "int" else kind)
        return found


def decoded_stream(spark: SparkSession, topic: Topic, options: StreamOptions,
                   committed_ranges: DataFrame | None = None) -> DataFrame:
    """Distinct messages of the topic with ``outcome`` and the six decoded fields."""
    return decoded_messages(distinct_stream(spark, topic, options, committed_ranges), options)


def distinct_stream(spark: SparkSession, topic: Topic, options: StreamOptions,
                    committed_ranges: DataFrame | None = None) -> DataFrame:
    """Messages of the topic, each once as far as ``options.dedupe`` says.

    ``committed_ranges`` (from ``offsets.covered_ranges``) drops messages a stopped run already
    committed, through a stream-static anti-join before any state is kept.
    """
    stream = read_messages(spark, topic, stream=True, starting_offsets=options.starting_offsets,
                           max_per_trigger=options.max_per_trigger)
    if committed_ranges is not None:
        stream = uncommitted(stream, committed_ranges)
    dedupe = options.dedupe or ("none" if topic.is_kafka else "state")
    if dedupe == "state":
        stream = distinct_messages(stream)
    elif dedupe == "horizon":
        stream = stream.withWatermark("timestamp", options.dedupe_horizon) \
            .repartition(*KEY).dropDuplicatesWithinWatermark(KEY)
    elif dedupe != "none":
        raise ValueError(f"unknown dedupe mode {dedupe!r}")
    return stream


def decoded_messages(messages: DataFrame, options: StreamOptions) -> DataFrame:
    """Messages with ``outcome`` and the decoded fields, or an error if one has to fail the job."""
    decoded = decode_records(messages, schemas=options.schemas)
    if options.on_invalid == "fail":
        place = F.concat_ws(" ", *KEY)
        error = F.raise_error(F.concat(F.lit(f"{UNDECODABLE}: "), place, F.lit(" "), "outcome"))
        return decoded.where(F.when(F.col("outcome").isin(*VALID_OUTCOMES), F.lit(True))
                             .otherwise(error.cast("boolean")))
    if options.on_invalid != "reject":
        raise ValueError(f"unknown way to handle invalid messages {options.on_invalid!r}")
    return decoded


def archived_stream(spark: SparkSession, topic: Topic, outputs: list[sinks.Output], checkpoint: str,
                    options: StreamOptions, committed_ranges: DataFrame | None = None,
                    prepare: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Write the decoded messages of the topic, each once, to ``outputs``.

    ``committed_ranges`` are offsets that an earlier run has done. ``prepare`` takes the place of
    decoding; it is called for each micro-batch.
    """
    prepare = prepare or partial(decoded_messages, options=options)
    sink = dict(available_now=options.available_now, processing_time=options.processing_time,
                stop_before=options.stop_before)
    if (options.dedupe or ("none" if topic.is_kafka else "ranges")) != "ranges":
        stream = distinct_stream(spark, topic, options, committed_ranges)
        return sinks.archive_all(stream, outputs, checkpoint, prepare=prepare, **sink)
    done = None if committed_ranges is None else committed_ranges.withColumn(
        "n_rows", F.col("end_offset") - F.col("start_offset"))
    stream = read_messages(spark, topic, stream=True, starting_offsets=options.starting_offsets,
                           max_per_trigger=options.max_per_trigger)
    return sinks.archive_all(stream, outputs, checkpoint, once=True, received=done,
                             prepare=prepare, **sink)


def valid(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("outcome").isin(*VALID_OUTCOMES))


def invalid(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("outcome").isin(*VALID_OUTCOMES)).select(
        *KEY, F.col("outcome").alias("reason"), F.octet_length("value").alias("value_length"),
        "value")


@dataclass
class IngestPaths:
    archive: str
    quarantine: str
    checkpoints: str
    predictions: str | None = None
    unscorable: str | None = None

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        return cls(f"{root}/archive", f"{root}/quarantine", f"{root}/checkpoints",
                   f"{root}/predictions", f"{root}/unscorable")


def start_ingest(spark: SparkSession, topic: Topic, paths: IngestPaths,
                 options: StreamOptions = StreamOptions(), partition_by_day: bool = False,
                 committed_ranges: DataFrame | None = None) -> list[StreamingQuery]:
    """Archive valid messages (six typed fields) and quarantine the rest, with a reason.

    Both come from one pass over the topic. With ``partition_by_day`` the archive adds the message timestamp and its UTC date and is
    partitioned by that date, so readers of a day range only list and scan those folders.
    """
    cols = options.archive_schema.fieldNames()
    partition_by: tuple[str, ...] = ()
    if partition_by_day:
        cols += ["timestamp", utc_date(F.col("timestamp")).alias("event_date")]
        partition_by = ("event_date",)
    outputs = [sinks.Output(paths.archive, lambda batch: valid(batch).select(*cols), partition_by),
               sinks.Output(paths.quarantine, invalid)]
    return [archived_stream(spark, topic, outputs, f"{paths.checkpoints}/ingest", options,
                            committed_ranges)]


def start_ingest_and_score(spark: SparkSession, topic: Topic, model: LinearModel | PipelineScorer,
                           paths: IngestPaths, options: StreamOptions = StreamOptions(),
                           committed_ranges: DataFrame | None = None) -> list[StreamingQuery]:
    """The ingest job, and a second one for predictions and for messages the model cannot score.

    The model was loaded once, before the stream starts: a registry model's parameters live in
    the scoring expression, and a saved MLlib pipeline transforms the stream directly. Every
    micro-batch scores with the same model.
    """
    queries = start_ingest(spark, topic, paths, options, committed_ranges=committed_ranges)
    outputs = [
        sinks.Output(paths.predictions, lambda batch: model.score(valid(batch))[0].select(
            *KEY, "email", "address", "prediction")),
        sinks.Output(paths.unscorable, lambda batch: model.score(valid(batch))[1].select(
            *KEY, "address", "reason"))]
    queries.append(archived_stream(spark, topic, outputs, f"{paths.checkpoints}/scores",
                                   replace(options, stop_before=None), committed_ranges))
    return queries


def start_delivery(spark: SparkSession, topic: Topic, model: LinearModel | PipelineScorer,
                   delivery: Delivery, checkpoint: str,
                   options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Score the topic and deliver the predictions to other systems, each once."""
    output = replace(delivery, rows=lambda batch: model.score(valid(batch))[0].select(
        *PREDICTIONS_SCHEMA.fieldNames()))
    return archived_stream(spark, topic, [output], checkpoint, options)


def start_scoring_in_service(spark: SparkSession, topic: Topic, store: ModelStore, paths: IngestPaths,
                             options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Score each micro-batch with the model that is in service in ``store`` when it begins.

    Predictions carry the ``model_id``. Messages that cannot be decoded or scored, or that come before
    any model is in service, go to ``paths.unscorable`` with a reason.
    """
    def scored(messages: DataFrame) -> DataFrame:
        decoded, model = decoded_messages(messages, options), store.in_service()
        undecodable = F.when(~F.col("outcome").isin(*VALID_OUTCOMES), F.col("outcome"))
        if model is None:
            return decoded.withColumns({
                "reason": F.coalesce(undecodable, F.lit(NO_MODEL)),
                "prediction": F.lit(None).cast("double"), "model_id": F.lit(None).cast("long")})
        return decoded.withColumn("reason", F.coalesce(undecodable, model.reject_reason())) \
            .withColumn("prediction", F.when(F.col("reason").isNull(), model.prediction())) \
            .withColumn("model_id", F.lit(model.model_id).cast("long"))

    outputs = [
        sinks.Output(paths.predictions, lambda batch: batch.where("reason is null").select(
            *KEY, "email", "model_id", "prediction")),
        sinks.Output(paths.unscorable, lambda batch: batch.where("reason is not null").select(
            *KEY, "address", "reason"))]
    return archived_stream(spark, topic, outputs, f"{paths.checkpoints}/scores", options,
                           prepare=scored)


def start_latest_per_email(spark: SparkSession, topic: Topic, path: str, checkpoint: str,
                           options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Per-email latest valid message and message count, kept in the state store.

    Latest is the greatest (timestamp, offset, partition, topic), so a late message counts by
    its own time, never by arrival. Partial aggregation runs before the shuffle, so the sender
    with a tenth of all messages reaches the state store as one row per task and batch.
    """
    decoded = valid(decoded_stream(spark, topic, options))
    order = [F.col("timestamp"), F.col("offset"), F.col("partition"), F.col("topic")]
    latest = F.max(F.struct(*order, *[F.col(c) for c in RECORD_COLUMNS[1:]]))
    agg = decoded.groupBy("email").agg(latest.alias("l"), F.count(F.lit(1)).alias("n_messages"))
    out = agg.select("email", *[F.col(f"l.{c}").alias(c) for c in RECORD_COLUMNS[1:]],
                     F.col("l.timestamp").alias("last_seen"), "n_messages")
    return sinks.changelog(out, path, checkpoint, options.available_now, options.processing_time)


def start_hourly_counts(spark: SparkSession, topic: Topic, path: str, checkpoint: str,
                        options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Message counts per topic, event-time hour and email, updated as messages arrive.

    Nothing is dropped for lateness: a late message updates its own hour's group. Counting at
    (topic, hour, email) grain keeps distinct senders exact; ``hourly_counts`` rolls the
    newest version of every group up to one row per topic and hour.
    """
    decoded = decoded_stream(spark, topic, options)
    ok = F.col("outcome").isin(*VALID_OUTCOMES)
    grouped = decoded.groupBy("topic", utc_hour(F.col("timestamp")).alias("window_start"),
                              "email")
    agg = grouped.agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(ok).alias("n_valid"))
    return sinks.changelog(agg, path, checkpoint, options.available_now, options.processing_time)


def hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """topic, window_start, n_messages, n_valid, n_emails from the hourly changelog."""
    groups = sinks.latest_rows(spark, path, ["topic", "window_start", "email"])
    return groups.groupBy("topic", "window_start").agg(
        F.sum("n_messages").alias("n_messages"), F.sum("n_valid").alias("n_valid"),
        F.count_if(F.col("email").isNotNull() & (F.col("n_valid") > 0)).alias("n_emails"))


def start_watermarked_hourly_counts(spark: SparkSession, topic: Topic, path: str,
                                    checkpoint: str, lateness: str = "1 hour",
                                    options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Hourly message counts per topic, appended once the watermark passes each hour.

    Messages more than ``lateness`` behind the latest event time seen are dropped, and so is
    the deduplication state for keys older than the watermark, so state stays bounded. With the
    deduplication chained in front of the aggregate, Spark judges a row's lateness against the
    watermark of the previous micro-batch, so lateness takes effect one micro-batch later.
    """
    stream = read_messages(spark, topic, stream=True, starting_offsets=options.starting_offsets,
                           max_per_trigger=options.max_per_trigger)
    marked = stream.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(KEY)
    counts = marked.groupBy("topic", F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_messages"))
    out = counts.select("topic", F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "n_messages")
    return sinks.archive(out, path, checkpoint, available_now=options.available_now,
                         processing_time=options.processing_time)


def start_spend_by_country_hourly(spark: SparkSession, topic: Topic, model: LinearModel,
                                  path: str, checkpoint: str,
                                  options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Scored messages per country and event-time hour: count, mean and max prediction."""
    scored, _ = model.score(valid(decoded_stream(spark, topic, options)))
    agg = scored.groupBy("address", utc_hour(F.col("timestamp")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("prediction").alias("mean_prediction"),
        F.max("prediction").alias("max_prediction"))
    return sinks.changelog(agg, path, checkpoint, options.available_now, options.processing_time)
