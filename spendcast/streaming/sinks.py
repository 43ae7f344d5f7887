"""Stream sinks: Parquet archives, update-mode changelogs, custom row writers, and supervision.

Every query gets its own checkpoint folder. Each micro-batch is written to a folder of its own and
overwritten if the batch is re-run, so a retried batch never adds rows twice. Archives also keep
runs with different checkpoints apart, so a new run adds to what earlier ones archived.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from functools import reduce

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendcast.operators.offsets import received_ranges, unreceived
from spendcast.versions import VersionLog

BATCH_COLUMN = "batch"
RUN_COLUMN = "run"
STOPPED = "stopped before micro-batch"
RANGES = StructType().add("topic", "string").add("partition", "integer") \
    .add("start_offset", "long").add("end_offset", "long").add("n_rows", "long")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


@dataclass
class Output:
    """An archive folder and the rows of each micro-batch that it gets.

    With ``partition_by``, rows of one partition folder are brought together first, so that a batch adds
    few files to each, not one per task.
    """

    path: str
    rows: Callable[[DataFrame], DataFrame] = lambda batch: batch
    partition_by: tuple[str, ...] = ()

    def save(self, batch: DataFrame, fmt: str, run: str, batch_id: int) -> None:
        rows = self.rows(batch)
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.format(fmt).mode("overwrite").partitionBy(*self.partition_by) \
            .save(f"{self.path}/{RUN_COLUMN}={run}/{BATCH_COLUMN}={batch_id}")


def archive(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
            partition_by: tuple[str, ...] = (), available_now: bool = True,
            processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append each micro-batch to a file archive; see ``archive_all``."""
    return archive_all(stream, [Output(path, partition_by=partition_by)], checkpoint, fmt,
                       available_now, processing_time, name)


def archive_all(stream: DataFrame, outputs: list[Output], checkpoint: str, fmt: str = "parquet",
                available_now: bool = True, processing_time: str | None = None,
                name: str | None = None, stop_before: int | None = None,
                once: bool = False, received: DataFrame | None = None,
                prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Append each micro-batch to file archives (Parquet by default; ORC, JSON or CSV too).

    A batch goes to a folder named by the run and the batch id. The run is the id that Spark keeps in
    the checkpoint, so a restart goes on with its folder, while a job whose checkpoint is new, or was
    lost, numbers its batches from 0 again in a folder of its own. Read an archive
    with ``read_archive``. With several outputs, a batch is computed once and kept until all are
    written. ``prepare`` is applied to it first. The query fails with ``STOPPED`` when it comes to the batch ``stop_before``; a restart
    on the same checkpoint goes on with that batch.

    With ``once``, each offset of a stream of messages is passed on once, and none that lies in the
    ranges ``received`` before (see ``offsets.received_ranges``). The ranges grow by every batch and
    are stored in the checkpoint, so replays are dropped across batches and restarts; without gaps in
    the topic, that is one row per partition, however many messages came.
    """
    run: Future[str] = Future()  # known once the query has started

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == stop_before:
            raise RuntimeError(f"{STOPPED} {batch_id}")
        ranges = None
        if once:
            spark, known = batch.sparkSession, received
            if batch_id:
                known = spark.read.schema(RANGES).parquet(_ranges(checkpoint, batch_id - 1))
            ranges = received_ranges(batch, spark.createDataFrame([], RANGES) if known is None
                                     else known.select(*RANGES.fieldNames()))
            batch = batch.distinct() if known is None else unreceived(batch, known)
        batch = prepare(batch)
        if len(outputs) > 1:
            batch.persist()
        try:
            for output in outputs:
                output.save(batch, fmt, run.result(), batch_id)
            if ranges is not None:
                ranges.write.mode("overwrite").parquet(_ranges(checkpoint, batch_id))
        finally:
            if len(outputs) > 1:
                batch.unpersist()

    writer = (stream.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    query = _trigger(writer, available_now, processing_time).start()
    run.set_result(f"r{query.id}")
    return query


def _ranges(checkpoint: str, batch_id: int) -> str:
    return f"{checkpoint}/received/{batch_id}"


def last_received(spark: SparkSession, query: StreamingQuery, checkpoint: str) -> DataFrame:
    """topic, partition, start_offset, end_offset, n_rows: the offset ranges that a finished query, of
    which ``checkpoint`` is the folder, has received so far."""
    return spark.read.schema(RANGES).parquet(_ranges(checkpoint, query.lastProgress["batchId"]))


def compacted_versions(spark: SparkSession, path: str) -> VersionLog:
    """Rewritten states of an archive: their data folder, and the last batch of each run in them."""
    return VersionLog(spark, f"{path}/_compacted/versions")


def finished_batches(spark: SparkSession, path: str) -> dict[str, int]:
    """The last micro-batch of each run in an archive."""
    rows = spark.read.schema(StructType().add(RUN_COLUMN, "string").add(BATCH_COLUMN, "long")) \
        .parquet(path).groupBy(RUN_COLUMN).agg(F.max(BATCH_COLUMN).alias("last")).collect()
    return {x[RUN_COLUMN]: x["last"] for x in rows}


def archive_parts(spark: SparkSession, path: str, schema: StructType,
                  fmt: str = "parquet") -> list[DataFrame]:
    """The batches of an archive, and before them what was rewritten last, if any."""
    version = compacted_versions(spark, path).latest()
    if version is None:
        return [spark.read.format(fmt).schema(schema).load(path)]
    for name, kind in ((RUN_COLUMN, "string"), (BATCH_COLUMN, "long")):
        if name not in schema.fieldNames():
            schema = StructType(list(schema.fields)).add(name, kind)
    rewritten = F.lit(False)
    for run, last in version[RUN_COLUMN].items():
        rewritten |= (F.col(RUN_COLUMN) == run) & (F.col(BATCH_COLUMN) <= last)
    return [spark.read.schema(schema).parquet(version["data"]),
            spark.read.format(fmt).schema(schema).load(path).where(~rewritten)]


def read_archive(spark: SparkSession, path: str, schema: StructType,
                 fmt: str = "parquet") -> DataFrame:
    """The rows of all runs in an archive, with the declared columns; none if none was archived."""
    return reduce(DataFrame.unionAll, [x.select(*schema.fieldNames())
                                       for x in archive_parts(spark, path, schema, fmt)])


def changelog(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
    """Write the rows an update-mode aggregation changes, one folder per micro-batch.

    The aggregation's state lives in the state store; this sink records each changed group with
    the batch that produced it, and ``latest_rows`` reads the newest version of every group.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest changelog row of every key (one row per key)."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("r")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


class JsonLinesWriter:
    """A row sink that hands each row to user code, one row at a time.

    Rows of one partition of one micro-batch go to one file named by both, so a re-run of
    that partition replaces the file rather than adding to it. ``path`` is a folder that every
    executor can write to, or a URI such as ``hdfs://`` or ``file://``.
    """

    def __init__(self, path: str, columns: list[str]):
        self.path = path
        self.columns = columns
        self._file = None
        self._tmp = None
        self._files = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        # "file:/folder" and "file:///folder" name the same folder; only the latter is a full URI.
        path = self.path.replace("file:/", "file:///", 1) \
            if self.path.startswith("file:/") and "://" not in self.path else self.path
        self._files, folder = fs.FileSystem.from_uri(path)
        self._files.create_dir(folder)
        self._final = f"{folder}/epoch-{epoch_id}-part-{partition_id}.json"
        self._tmp = self._final + ".inprogress"
        self._file = self._files.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        record = {c: row[c] for c in self.columns}
        self._file.write((json.dumps(record, default=str) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        if self._file is not None:
            self._file.close()
            if error is None:
                self._files.move(self._tmp, self._final)


def for_each(stream: DataFrame, writer, checkpoint: str, available_now: bool = True
             ) -> StreamingQuery:
    """Run ``writer`` (open/process/close) on every row of the stream.

    The writer's module is shipped with the task by value, so executors need not have this
    package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[type(writer).__module__])
    w = stream.writeStream.foreach(writer).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, None).start()


def preview(stream: DataFrame, checkpoint: str, rows: int = 20, available_now: bool = True
            ) -> StreamingQuery:
    """Print how many rows every micro-batch has, and up to ``rows`` of them, to the console."""
    def show_batch(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}: {batch.count()} rows")
        batch.show(rows, truncate=False)

    w = stream.writeStream.foreachBatch(show_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, None).start()


def supervise(queries: list[StreamingQuery], on_progress: Callable | None = None) -> None:
    """Wait for every query; when one fails, stop the others and raise its error.

    Bounded (available-now) queries end by themselves. For unbounded ones this blocks until a
    query stops, which the caller can trigger with ``query.stop()`` from another thread.
    """
    remaining = list(queries)
    try:
        while remaining:
            for q in list(remaining):
                if q.awaitTermination(1):
                    remaining.remove(q)
                    if q.exception() is not None:
                        raise q.exception()
                elif on_progress is not None:
                    on_progress(q)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
