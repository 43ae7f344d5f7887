"""The offset log of a stopped stream run: audit it, measure lag, and resume after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.operators.ordered import DEFAULT_BUCKET_WIDTH, greatest_before, offset_bucket

PARTITION_KEY = ["topic", "partition"]
SHORT_RANGE = 64  # offsets


def distinct_entries(commits: DataFrame) -> DataFrame:
    """Commit entries with repeats removed (entries with one batch_id are whole copies, so a hash
    distinct over the row removes them without a first-value aggregate)."""
    return commits.distinct()


def audit_commits(commits: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """topic, partition, batch_id, kind, expected_offset, found_offset per anomaly.

    Entries are ordered by start, end and batch id within a topic partition; each is compared
    with the entry just before it ('overlap' or 'gap'), and an entry whose end does not exceed
    its start is an 'empty_range'.
    """
    entries = distinct_entries(commits)
    prev = greatest_before(
        entries, PARTITION_KEY, [F.col("start_offset"), F.col("end_offset"), F.col("batch_id")],
        F.struct("start_offset", "end_offset", "batch_id"),
        offset_bucket(F.col("start_offset"), bucket_width), "previous")
    prev_end = F.col("previous.end_offset")

    def anomaly(kind: str, expected, found):
        return F.struct(F.lit(kind).alias("kind"), expected.cast("long").alias("expected_offset"),
                        found.cast("long").alias("found_offset"))

    start, end = F.col("start_offset"), F.col("end_offset")
    found = F.array(
        F.when(end <= start, anomaly("empty_range", start, end)),
        F.when(start < prev_end, anomaly("overlap", prev_end, start)),
        F.when(start > prev_end, anomaly("gap", prev_end, start)),
    )
    return (prev.select(*PARTITION_KEY, "batch_id", F.explode(F.filter(found, lambda a: a.isNotNull()))
                        .alias("a"))
            .select(*PARTITION_KEY, "batch_id", "a.kind", "a.expected_offset", "a.found_offset"))


def covered_ranges(commits: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """topic, partition, start_offset, end_offset: the committed offsets as disjoint ranges.

    Overlapping and touching entries are merged: an entry opens a new range when its start lies
    beyond the greatest end of all earlier entries.
    """
    entries = distinct_entries(commits).where(F.col("end_offset") > F.col("start_offset"))
    order = [F.col("start_offset"), F.col("end_offset"), F.col("batch_id")]
    bucket = offset_bucket(F.col("start_offset"), bucket_width)
    reach = greatest_before(entries, PARTITION_KEY, order, F.col("end_offset"), bucket, "__reach")
    opens = reach.withColumn("__open", F.when(
        F.col("__reach").isNull() | (F.col("start_offset") > F.col("__reach")),
        F.col("start_offset")))
    owner = greatest_before(opens, PARTITION_KEY, order, F.col("__open"), bucket, "__owner")
    owner = owner.withColumn("range_start", F.greatest("__owner", "__open"))
    return owner.groupBy(*PARTITION_KEY, "range_start").agg(F.max("end_offset").alias("end_offset")) \
        .withColumnRenamed("range_start", "start_offset")


def _joined_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """``ranges`` in which those of equal ``keys`` that touch or overlap are one, with all their rows."""
    ordered = Window.partitionBy(*keys).orderBy("start_offset", "end_offset")
    reach = F.max("end_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_offset") > F.col("reach"), F.lit(True)).cast("int")
    return ranges.withColumn("reach", reach) \
        .withColumn("number", F.sum(opens).over(ordered.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*keys, "number").agg(
            F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset"),
            F.sum("n_rows").alias("n_rows")).drop("number")


def received_ranges(messages: DataFrame, earlier: DataFrame,
                    bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """topic, partition, start_offset, end_offset, n_rows: ``earlier`` ranges of the same columns and
    the offsets of ``messages``, merged. ``n_rows`` counts messages, repeated ones as often as they
    come.

    Messages that arrive out of order leave many short ranges, so ranges are cut at the borders of
    offset buckets and merged in each bucket. Only those that reach a border then meet in one window
    per partition: two per bucket at most.
    """
    columns = [*PARTITION_KEY, "start_offset", "end_offset", "n_rows"]
    start, end, bucket = F.col("start_offset"), F.col("end_offset"), F.col("bucket")
    cut_start = F.greatest(start, bucket * bucket_width)
    cut_end = F.least(end, (bucket + 1) * bucket_width)
    repeats = F.when(start == cut_start, F.col("n_rows") - (end - start)).otherwise(0)
    cut = earlier.withColumn("bucket", F.explode(F.sequence(
        offset_bucket(start, bucket_width), offset_bucket(end - 1, bucket_width)))).select(
            *PARTITION_KEY, "bucket", cut_start.alias("start_offset"), cut_end.alias("end_offset"),
            (cut_end - cut_start + repeats).alias("n_rows"))
    single = messages.select(
        *PARTITION_KEY, offset_bucket(F.col("offset"), bucket_width).alias("bucket"),
        F.col("offset").alias("start_offset"), (F.col("offset") + 1).alias("end_offset"),
        F.lit(1).cast("long").alias("n_rows"))
    inside = _joined_ranges(single.unionAll(cut), [*PARTITION_KEY, "bucket"])
    at_border = (start % bucket_width == 0) | (end % bucket_width == 0)
    return _joined_ranges(inside.withColumn("bucket", F.when(~at_border, bucket)),
                          [*PARTITION_KEY, "bucket"]).select(*columns)


def unreceived(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct messages at offsets in none of ``ranges``, of which only the parts near the messages are
    used.

    Messages that arrive out of order leave many short ranges. Those are looked up in small buckets, so
    that a message meets only a few of them.
    """
    spans = messages.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("low"),
                                                 (F.max("offset") + 1).alias("high"))
    near = ranges.join(spans, PARTITION_KEY).select(
        *PARTITION_KEY, F.greatest("start_offset", "low").alias("start_offset"),
        F.least("end_offset", "high").alias("end_offset")).where("start_offset < end_offset")
    short = F.col("end_offset") - F.col("start_offset") <= SHORT_RANGE
    rest = _outside(uncommitted(messages, near.where(~short)), near.where(short), SHORT_RANGE)
    # The bucket stays until copies are dropped, so that they are found where the join has put them.
    return rest.distinct().drop("__bucket")


def uncommitted(messages: DataFrame, ranges: DataFrame,
                bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Messages whose offset lies in no committed range of their topic partition.

    Each range is listed once per offset bucket it touches, so the anti-join is an equi-join on
    (topic, partition, bucket) plus a range test; the ranges are disjoint, so a message meets at
    most one candidate. Works on a stream as a stream-static anti-join.
    """
    return _outside(messages, ranges, bucket_width).drop("__bucket")


def _outside(messages: DataFrame, ranges: DataFrame, bucket_width: int) -> DataFrame:
    """What ``uncommitted`` returns, and the offset bucket of each message as ``__bucket``."""
    by_bucket = ranges.select(
        *PARTITION_KEY, "start_offset", "end_offset",
        F.explode(F.sequence(offset_bucket(F.col("start_offset"), bucket_width),
                             offset_bucket(F.col("end_offset") - 1, bucket_width)))
        .alias("__bucket")).withColumnsRenamed(
            {"topic": "__topic", "partition": "__partition"})
    m = messages.withColumn("__bucket", offset_bucket(F.col("offset"), bucket_width))
    cond = ((m["topic"] == by_bucket["__topic"]) & (m["partition"] == by_bucket["__partition"])
            & (m["__bucket"] == by_bucket["__bucket"])
            & (m["offset"] >= by_bucket["start_offset"]) & (m["offset"] < by_bucket["end_offset"]))
    return m.join(by_bucket, cond, "left_anti")


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """topic, partition, log_start_offset, log_end_offset, committed_offset, n_batches, lag,
    last_commit_at for every topic partition present in the log."""
    log = messages.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("log_start_offset"),
        (F.max("offset") + 1).alias("log_end_offset"))
    done = distinct_entries(commits).groupBy(*PARTITION_KEY).agg(
        F.max("end_offset").alias("committed_offset"),
        F.count(F.lit(1)).alias("n_batches"),
        F.max("committed_at").alias("last_commit_at"))
    joined = log.join(done, PARTITION_KEY, "left")
    return joined.select(
        *PARTITION_KEY, "log_start_offset", "log_end_offset", "committed_offset",
        F.coalesce("n_batches", F.lit(0)).cast("long").alias("n_batches"),
        (F.col("log_end_offset") - F.coalesce("committed_offset", "log_start_offset")).alias("lag"),
        "last_commit_at")


def restart_plan(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """topic, partition, starting_offset, n_skipped, n_reread, n_new per partition of the log.

    A restarted job begins at ``starting_offset``, the first offset that no commit covers, or past the
    last one. The counts are of distinct offsets: before it, after it but committed nevertheless, and
    not committed.
    """
    offsets = messages.select(*PARTITION_KEY, "offset").distinct()
    new = uncommitted(offsets, covered_ranges(commits)).groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_new"), F.count("*").alias("n_new"))
    ends = offsets.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end_offset"))
    starts = ends.join(new, PARTITION_KEY, "left").select(
        *PARTITION_KEY, F.coalesce("first_new", "end_offset").alias("starting_offset"),
        F.coalesce("n_new", F.lit(0)).alias("n_new"))
    below = F.col("offset") < F.col("starting_offset")
    return offsets.join(starts, PARTITION_KEY).groupBy(*PARTITION_KEY, "starting_offset", "n_new") \
        .agg(F.count_if(below).alias("n_skipped"), F.count_if(~below).alias("n_read")) \
        .select(*PARTITION_KEY, "starting_offset", "n_skipped",
                (F.col("n_read") - F.col("n_new")).alias("n_reread"), "n_new")


def starting_offsets(plan: DataFrame) -> dict[str, dict[int, int]]:
    """The first offset to read by topic and partition, from one row per partition."""
    found: dict[str, dict[int, int]] = {}
    for x in plan.select(*PARTITION_KEY, "starting_offset").collect():
        found.setdefault(x["topic"], {})[x["partition"]] = x["starting_offset"]
    return found
