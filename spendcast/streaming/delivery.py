"""Handing a stream's rows to other systems, which see each finished micro-batch once.

A micro-batch that fails may leave files behind, and its repetition may write fewer or other ones. So
every attempt writes to a folder of its own, and only when all of its files are complete are they
listed, in a text file per micro-batch that appears in one step. Such lists, with one path per line,
are what Hive, Trino and Athena read as a table in symlink format; in Spark, use ``read_delivery``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendcast.schema import MESSAGE_KEY
from spendcast.sources.messages import tasks_for
from spendcast.streaming.sinks import BATCH_COLUMN, RUN_COLUMN, Output
from spendcast.versions import files_under, place_file

DATA = "data"
FINISHED = "finished"
SAME_PREDICTION = 1e-9  # relative difference


@dataclass
class Delivery(Output):
    """A folder that gets the rows of each micro-batch once, however often the batch is repeated.

    ``files`` is the number of files per batch (by default one per task). ``check`` is called with the
    rows that were written, before readers see them. If it raises an error, the batch fails and stays
    hidden. Files of failed attempts stay where they are, unlisted.
    """

    files: int | None = None
    check: Callable[[DataFrame], None] = lambda written: None

    def save(self, batch: DataFrame, fmt: str, run: str, batch_id: int) -> None:
        spark = batch.sparkSession
        finished = f"{self.path}/{FINISHED}/{run}-{batch_id}.txt"
        if files_under(spark, finished):
            return  # the batch is repeated because the job failed after delivering it
        rows = self.rows(batch)
        if self.files:
            rows = rows.repartition(self.files)
        folder = f"{self.path}/{DATA}/{RUN_COLUMN}={run}/{BATCH_COLUMN}={batch_id}" \
                 f"/attempt={uuid.uuid4().hex}"
        rows.write.format(fmt).partitionBy(*self.partition_by).save(folder)
        self.check(spark.read.format(fmt).schema(rows.schema).load(folder))
        place_file(spark, finished, "".join(f"{x}\n" for x in files_under(spark, folder)))


def _read(spark: SparkSession, path: str, files: list[str], schema: StructType, fmt: str) -> DataFrame:
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).option("basePath", f"{path}/{DATA}").load(files) \
        .select(*schema.fieldNames())


def read_delivery(spark: SparkSession, path: str, schema: StructType,
                  fmt: str = "parquet") -> DataFrame:
    """The rows of all finished micro-batches; none if none is finished."""
    lists = files_under(spark, f"{path}/{FINISHED}")
    files = [x.value for x in spark.read.text(lists).collect()] if lists else []
    return _read(spark, path, files, schema, fmt)


def read_attempts(spark: SparkSession, path: str, schema: StructType,
                  fmt: str = "parquet") -> DataFrame:
    """All rows that were written, those of failed attempts included."""
    return _read(spark, path, files_under(spark, f"{path}/{DATA}"), schema, fmt)


def audit_delivery(messages: DataFrame, predictions: DataFrame, delivered: DataFrame,
                   written: DataFrame) -> DataFrame:
    """topic, partition, n_scored, n_delivered, n_written, n_wrong for each partition of ``messages``.

    ``n_wrong`` counts ``predictions`` that were not delivered, and delivered rows that repeat another
    or differ from the prediction for their message. All columns are 0 where nothing was scored.

    Both sides are joined in ``tasks_for(messages)`` partitions, as a full join can't split large ones.
    """
    place, values = ["topic", "partition"], F.struct("email", "address", "prediction")
    pairs = predictions.select(*MESSAGE_KEY, values.alias("want")).join(
        delivered.select(*MESSAGE_KEY, values.alias("got"))
        .repartition(tasks_for(messages), *MESSAGE_KEY), list(MESSAGE_KEY), "full")
    a, b = F.col("want.prediction"), F.col("got.prediction")
    same = (F.col("want.email").eqNullSafe(F.col("got.email"))
            & F.col("want.address").eqNullSafe(F.col("got.address"))
            & ((a == b) | (F.abs(a - b) <= SAME_PREDICTION * F.greatest(F.abs(a), F.abs(b)))))
    keys = pairs.groupBy(*MESSAGE_KEY).agg(
        F.max(F.col("want").isNotNull().cast("long")).alias("n_scored"),
        F.count("got").alias("n_delivered"), F.max(F.coalesce(same, F.lit(False)).cast("long")).alias("right"))
    counts = keys.groupBy(*place).agg(
        F.sum("n_scored").alias("n_scored"), F.sum("n_delivered").alias("n_delivered"),
        F.sum(F.col("n_scored") + F.col("n_delivered") - 2 * F.col("right")).alias("n_wrong"))
    attempts = written.groupBy(*place).agg(F.count("*").alias("n_written"))
    found = messages.select(*place).distinct().join(counts, place, "left").join(attempts, place, "left")
    return found.select(*place, *[F.coalesce(F.col(x), F.lit(0)).alias(x) for x in
                                  ("n_scored", "n_delivered", "n_written", "n_wrong")])
