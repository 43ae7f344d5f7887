"""Ingest jobs for special cases: several message schemas, no tolerance for bad messages, the replay
of exported files, and a restart in the middle of a topic.

Each function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendcast.plans.message_reports import message_topic
from spendcast.plans.publishing import to_messages
from spendcast.schema import (
    DEVICE_RECORD_AVRO_SCHEMA,
    ENVELOPE_SCHEMA,
    RECORD_AVRO_SCHEMA,
    RECORD_COLUMNS,
)
from spendcast.session import new_work_dir
from spendcast.sources.csv_export import accepted_rows
from spendcast.sources.messages import Topic, write_messages
from spendcast.sources.tables import read_table
from spendcast.streaming import jobs, sinks
from spendcast.streaming.compaction import compact_archive, file_counts


def ingest_mixed_schemas(spark: SparkSession, folder: str, schemas: tuple[str, ...] = (
        DEVICE_RECORD_AVRO_SCHEMA, RECORD_AVRO_SCHEMA)) -> DataFrame:
    """The archive of a topic with messages of older and newer producers: key columns and the fields
    of all ``schemas`` (newest first)."""
    paths = jobs.IngestPaths.under(new_work_dir(spark, "ingest_mixed"))
    options = jobs.StreamOptions(schemas=schemas)
    sinks.supervise(jobs.start_ingest(spark, message_topic(folder), paths, options))
    return sinks.read_archive(spark, paths.archive, options.archive_schema)


def _archived_rows(spark: SparkSession, path: str) -> int:
    """Rows of an archive; 0 where a job failed before it made the folder."""
    try:
        return sinks.read_archive(spark, path, jobs.ARCHIVE_SCHEMA).count()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def ingest_fail_on_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """topic, failed, n_archived: each topic ingested by a job of its own that fails on a message it
    cannot decode. Any other failure is raised."""
    path = message_topic(folder).path
    names = [x["topic"] for x in read_table(spark, folder, "web_messages").select("topic")
             .distinct().orderBy("topic").collect()]
    options = jobs.StreamOptions(on_invalid="fail")
    results = []
    for name in names:
        paths = jobs.IngestPaths.under(new_work_dir(spark, "ingest_strict"))
        failed = False
        try:
            sinks.supervise(jobs.start_ingest(spark, Topic.files(path, name), paths, options))
        except StreamingQueryException as error:
            if jobs.UNDECODABLE not in str(error):
                raise
            failed = True
        results.append((name, failed, _archived_rows(spark, paths.archive)))
    return spark.createDataFrame(results, "topic string, failed boolean, n_archived long")


def export_envelopes(messages: DataFrame) -> DataFrame:
    """Envelope rows of replayed export lines: a partition per file, the line number as offset."""
    files = messages.select("file_name").distinct() \
        .withColumn("partition", F.row_number().over(Window.orderBy("file_name")) - 1)
    return messages.join(files, "file_name").select(
        F.lit("export-replay").alias("topic"), "partition", F.col("line_no").cast("long")
        .alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"),
        "key", "value").select(*ENVELOPE_SCHEMA.fieldNames())


def replay_exports_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The six message fields, n_exported, n_archived: accepted export lines, sent as messages and
    ingested as a stream, next to what the archive then holds."""
    root = new_work_dir(spark, "export_round_trip")
    exported = accepted_rows(read_table(spark, folder, "activity_export_lines"))
    messages, _ = to_messages(exported, provenance=("file_name", "line_no"))
    topic = Topic.files(f"{root}/messages")
    write_messages(export_envelopes(messages), topic)
    paths = jobs.IngestPaths.under(f"{root}/run")
    sinks.supervise(jobs.start_ingest(spark, topic, paths))
    archived = sinks.read_archive(spark, paths.archive, jobs.ARCHIVE_SCHEMA)
    sides = exported.select(*RECORD_COLUMNS, F.lit(1).alias("sent"), F.lit(0).alias("kept")) \
        .unionAll(archived.select(*RECORD_COLUMNS, F.lit(0), F.lit(1)))
    return sides.groupBy(*RECORD_COLUMNS).agg(F.sum("sent").alias("n_exported"),
                                              F.sum("kept").alias("n_archived"))


def topic_of_files(spark: SparkSession, folder: str, path: str, batches: int) -> tuple[Topic, int]:
    """The messages as a topic of several files, and the files that make one of ``batches``."""
    topic = Topic.files(path)
    per_batch = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")) // batches)
    write_messages(read_table(spark, folder, "web_messages").repartition(per_batch * batches), topic)
    return topic, per_batch


def received_offset_ranges(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """topic, partition, first_offset, end_offset, n_missing_before, n_replayed: what an ingest in
    several micro-batches has received, as ranges of offsets without a gap.

    The same ranges keep replayed messages out of the archive. ``n_missing_before`` counts the offsets
    lost between two ranges of a partition.
    """
    root = new_work_dir(spark, "received")
    topic, per_batch = topic_of_files(spark, folder, f"{root}/messages", batches)
    paths = jobs.IngestPaths.under(root)
    queries = jobs.start_ingest(spark, topic, paths, jobs.StreamOptions(max_per_trigger=per_batch))
    sinks.supervise(queries)
    found = sinks.last_received(spark, queries[0], f"{paths.checkpoints}/ingest")
    before = F.lag("end_offset").over(Window.partitionBy("topic", "partition").orderBy("start_offset"))
    return found.select(
        "topic", "partition", F.col("start_offset").alias("first_offset"), "end_offset",
        (F.col("start_offset") - before).alias("n_missing_before"),
        (F.col("n_rows") - (F.col("end_offset") - F.col("start_offset"))).alias("n_replayed"))


def compacted_archive(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """event_date, n_rows, n_files_before, n_files_after: the day-partitioned archive of an ingest in
    several micro-batches, rewritten into few large files."""
    root = new_work_dir(spark, "compaction")
    topic, per_batch = topic_of_files(spark, folder, f"{root}/messages", batches)
    paths = jobs.IngestPaths.under(root)
    sinks.supervise(jobs.start_ingest(spark, topic, paths, jobs.StreamOptions(
        max_per_trigger=per_batch), partition_by_day=True))
    before = file_counts(spark, paths.archive, jobs.DAY_ARCHIVE_SCHEMA) \
        .select("event_date", F.col("n_files").alias("n_files_before"))
    compact_archive(spark, paths.archive, jobs.DAY_ARCHIVE_SCHEMA)
    return file_counts(spark, paths.archive, jobs.DAY_ARCHIVE_SCHEMA).join(before, "event_date") \
        .select("event_date", "n_rows", "n_files_before", F.col("n_files").alias("n_files_after"))


def stream_restart_equivalence(spark: SparkSession, folder: str, batches: int = 2) -> DataFrame:
    """topic, partition, n_uninterrupted, n_restarted, n_before_stop, n_differing: the archive of an
    ingest that stopped after ``batches`` micro-batches and was restarted, next to that of one
    that ran through. ``n_differing`` counts rows that one archive holds more often.

    The messages are first copied to a topic of several files, so that there are more batches than
    that.
    """
    root = new_work_dir(spark, "ingest_restart")
    topic, per_batch = topic_of_files(spark, folder, f"{root}/messages", batches + 2)
    through, restarted = (jobs.IngestPaths.under(f"{root}/{x}") for x in ("through", "restarted"))
    options = jobs.StreamOptions(max_per_trigger=per_batch)
    sinks.supervise(jobs.start_ingest(spark, topic, through, options))
    try:
        sinks.supervise(jobs.start_ingest(spark, topic, restarted,
                                          replace(options, stop_before=batches)))
    except StreamingQueryException as error:
        if sinks.STOPPED not in str(error):
            raise
    sinks.supervise(jobs.start_ingest(spark, topic, restarted, options))

    schema = StructType(list(jobs.ARCHIVE_SCHEMA.fields)).add(sinks.BATCH_COLUMN, "long")
    # As text, 0.0 and -0.0 differ and every NaN is the same.
    row = ["topic", "partition", "offset", *[F.col(x).cast("string").alias(x) for x in RECORD_COLUMNS]]
    early = (F.col(sinks.BATCH_COLUMN) < batches).cast("int")
    sides = sinks.read_archive(spark, through.archive, schema) \
        .select(*row, F.lit(1).alias("through"), F.lit(0).alias("again"), F.lit(0).alias("early")) \
        .unionAll(sinks.read_archive(spark, restarted.archive, schema)
                  .select(*row, F.lit(0), F.lit(1), early))
    rows = sides.groupBy("topic", "partition", "offset", *RECORD_COLUMNS) \
        .agg(*[F.sum(x).alias(x) for x in ("through", "again", "early")])
    found = rows.groupBy("topic", "partition").agg(
        F.sum("through").alias("n_uninterrupted"), F.sum("again").alias("n_restarted"),
        F.sum("early").alias("n_before_stop"),
        F.sum(F.abs(F.col("through") - F.col("again"))).alias("n_differing"))
    return read_table(spark, folder, "web_messages").select("topic", "partition").distinct() \
        .join(found, ["topic", "partition"], "left").fillna(0, found.columns[2:])
