"""Topics of activity messages: a Kafka topic, or a folder of Parquet message files.

Both give rows of the Kafka envelope (topic, partition, offset, timestamp, timestamp_type, key,
value), so every later step is shared. Message files let the stream jobs run, be tested and be
replayed without a broker; Kafka needs the spark-sql-kafka package on the classpath.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.schema import ENVELOPE_SCHEMA, MESSAGE_KEY


MESSAGES_PER_TASK = 1 << 18


@dataclass(frozen=True)
class Topic:
    """Where messages are read from or published to.

    ``kafka_topic`` with ``bootstrap_servers`` names a Kafka topic; otherwise ``path`` is a
    folder (or glob) of Parquet files holding envelope rows, of which ``name`` picks one topic.
    """

    path: str | None = None
    kafka_topic: str | None = None
    bootstrap_servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    name: str | None = None

    @classmethod
    def files(cls, path: str, name: str | None = None) -> "Topic":
        return cls(path=path, name=name)

    @classmethod
    def kafka(cls, bootstrap_servers: str, topic: str, **options: str) -> "Topic":
        return cls(kafka_topic=topic, bootstrap_servers=bootstrap_servers, options=options)

    @property
    def is_kafka(self) -> bool:
        return self.kafka_topic is not None


def read_messages(spark: SparkSession, topic: Topic, stream: bool = False,
                  starting_offsets: str | dict[str, dict[int, int]] = "earliest",
                  max_per_trigger: int | None = None,
                  ) -> DataFrame:
    """Envelope rows of ``topic``, as a batch table or an unbounded stream.

    Streams start from the earliest offset by default, so a first run does not skip messages
    already on the topic. ``starting_offsets`` can also give the first offset to read by topic and
    partition; partitions that it doesn't name are read from their beginning (Kafka wants all
    named). Message files are filtered by it at the scan. ``max_per_trigger`` caps offsets (Kafka) or files (message files) per
    micro-batch; parallelism follows the topic's partitions or files.
    """
    if topic.is_kafka:
        if isinstance(starting_offsets, dict):
            starting_offsets = json.dumps(starting_offsets)
        reader = spark.readStream if stream else spark.read
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", topic.bootstrap_servers)
                  .option("subscribe", topic.kafka_topic)
                  .option("startingOffsets", starting_offsets))
        if max_per_trigger and stream:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        for key, value in topic.options.items():
            reader = reader.option(key, value)
        df = reader.load()
        return df.select(*[F.col(c).alias(c.lower() if c != "timestampType" else "timestamp_type")
                           for c in ("topic", "partition", "offset", "timestamp", "timestampType",
                                     "key", "value")])
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(ENVELOPE_SCHEMA)
    if stream and max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    df = reader.parquet(_stream_path(topic.path) if stream else topic.path) \
        .select(*ENVELOPE_SCHEMA.fieldNames())
    if isinstance(starting_offsets, dict):
        df = df.where(_from_offsets(starting_offsets))
    return df if topic.name is None else df.where(F.col("topic") == topic.name)


def _from_offsets(first: dict[str, dict[int, int]]) -> Column:
    """Offsets to read, in a form that reaches the Parquet scan."""
    wanted = ~F.col("topic").isin(*first)
    for name, partitions in first.items():
        for partition, offset in partitions.items():
            wanted |= (F.col("topic") == name) & (F.col("partition") == partition) \
                & (F.col("offset") >= offset)
        wanted |= (F.col("topic") == name) & ~F.col("partition").isin(*partitions)
    return wanted


def _stream_path(path: str) -> str:
    """A file stream source lists a folder or a glob; a single local file becomes a glob
    that matches only itself."""
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def tasks_for(messages: DataFrame) -> int:
    """How many partitions a join or grouping of ``messages`` by key needs to keep each task small.

    The session's number of shuffle partitions, or more for a long topic.
    """
    usual = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, messages.count() // MESSAGES_PER_TASK + 1)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): replayed envelope rows are whole copies.

    In batch this is a plain ``distinct``, a hash aggregate that combines copies map-side
    (deduplicating on the key alone would keep a first-value buffer of the binary payload and
    fall back to a sort-based aggregate); select only the columns in use before. On a stream the state store (RocksDB) keeps only the
    keys seen, so a copy that arrives in any later micro-batch, or after a restart, is dropped.
    """
    if df.isStreaming:
        # The state store needs the rows hashed by key anyway; doing it first lets the decode
        # that follows run on every shuffle partition, not on one task per source file.
        return df.repartition(*MESSAGE_KEY).dropDuplicates(list(MESSAGE_KEY))
    return df.distinct()


def write_messages(df: DataFrame, topic: Topic, mode: str = "append") -> None:
    """Publish ``key``/``value`` rows (plus any provenance columns) to ``topic``.

    Kafka writes wait for all in-sync replicas and retry five times; failures propagate and
    fail the job. File topics append Parquet files.
    """
    if topic.is_kafka:
        cols = ["key", "value"] + (["headers"] if "headers" in df.columns else [])
        connection = {k: v for k, v in topic.options.items() if k.startswith("kafka.")}
        (df.select(*cols).write.format("kafka")
         .options(**{"kafka.acks": "all", "kafka.retries": "5", **connection})
         .option("kafka.bootstrap.servers", topic.bootstrap_servers)
         .option("topic", topic.kafka_topic)
         .save())
        return
    df.write.mode(mode).parquet(topic.path)
