"""Rewriting the many small files of a day-partitioned archive into few large ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendcast.schema import MESSAGE_KEY
from spendcast.streaming.sinks import RUN_COLUMN, archive_parts, compacted_versions, finished_batches

TARGET_BYTES = 256 << 20


def file_counts(spark: SparkSession, path: str, schema: StructType, by: str = "event_date") -> DataFrame:
    """``by``, n_rows, n_files, n_bytes: what an archive holds for each day, and in how many files."""
    parts = [x.select(by, F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_size").alias("size"))
             for x in archive_parts(spark, path, schema)]
    rows = parts[0] if len(parts) == 1 else parts[0].unionAll(parts[1])
    return rows.groupBy(by, "file", "size").agg(F.count("*").alias("n_rows")).groupBy(by).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_files"), F.sum("size").alias("n_bytes"))


def compact_archive(spark: SparkSession, path: str, schema: StructType, by: str = "event_date",
                    target_bytes: int = TARGET_BYTES) -> int:
    """Rewrite the archive into files of about ``target_bytes``, and return the new version's number.

    Readers (``sinks.read_archive``) see the old files until all new ones are complete, then only the
    new ones and batches archived since. The old files stay where they are; once no reader needs
    them, an operator can remove the batches that the version lists. Run it while no micro-batch is
    being written. A day never gets more files than it had. If the job fails, nothing changes.
    """
    done = finished_batches(spark, path)
    counts = file_counts(spark, path, schema, by).select(by, F.greatest(F.lit(1), F.least(
        "n_files", F.ceil(F.col("n_bytes") / target_bytes))).cast("int").alias("parts"))
    # New files are numbered through all days, and each is written by a task of its own.
    counts = counts.withColumn("first", F.sum("parts").over(Window.orderBy(by)) - F.col("parts")).persist()
    total = counts.agg(F.sum("parts")).first()[0] or 1
    rows = [x.select(*schema.fieldNames()) for x in archive_parts(spark, path, schema)]
    whole = rows[0] if len(rows) == 1 else rows[0].unionAll(rows[1])
    data = f"{path}/_compacted/data-{uuid.uuid4().hex[:12]}"
    file = (F.col("first") + F.pmod(F.xxhash64(*MESSAGE_KEY), F.col("parts"))).cast("int")
    whole.join(F.broadcast(counts), by).repartitionById(total, file) \
        .select(*schema.fieldNames()).write.partitionBy(by).parquet(data)
    counts.unpersist()
    return compacted_versions(spark, path).publish({"data": data, RUN_COLUMN: done})
