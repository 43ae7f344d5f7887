"""Operators over message envelopes: decode, quarantine, deduplicate and profile the stream.

All of them work on envelope rows from ``spendcast.sources.messages``; the stateless ones work
unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.avro_binary import VALID_OUTCOMES, decode_records, encode_columns
from spendcast.functions.event_time import utc_date
from spendcast.operators.ordered import DEFAULT_BUCKET_WIDTH, greatest_before, offset_bucket
from spendcast.schema import MESSAGE_KEY, RECORD_COLUMNS
from spendcast.sources.messages import distinct_messages

KEY = list(MESSAGE_KEY)


def decode_messages(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The six typed fields of every valid value, one row per input row (no deduplication).

    Only ``value`` (and the ``keep`` columns) are read; trailing bytes after a complete record
    are ignored and invalid values are dropped.
    """
    decoded = decode_records(envelopes.select(*keep, "value"))
    return decoded.where(F.col("outcome").isin(*VALID_OUTCOMES)).select(*keep, *RECORD_COLUMNS)


def archive_rows(envelopes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The archived form of a topic: one row per distinct (topic, partition, offset) with a
    valid value, its key columns, any ``extra`` envelope columns, then the six fields."""
    decoded = decode_records(distinct_messages(envelopes.select(*KEY, *extra, "value")))
    return decoded.where(F.col("outcome").isin(*VALID_OUTCOMES)).select(
        *KEY, *extra, *RECORD_COLUMNS)


def quarantine_rows(envelopes: DataFrame) -> DataFrame:
    """topic, partition, offset, reason, value_length, value of every undecodable message."""
    decoded = decode_records(distinct_messages(envelopes.select(*KEY, "value")))
    return decoded.where(~F.col("outcome").isin(*VALID_OUTCOMES)).select(
        *KEY, F.col("outcome").alias("reason"), F.octet_length("value").alias("value_length"),
        "value")


def decode_error_summary(envelopes: DataFrame) -> DataFrame:
    """topic, outcome, n_messages over distinct messages."""
    decoded = decode_records(distinct_messages(envelopes.select(*KEY, "value")))
    return decoded.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("n_messages"))


def reencode(archived: DataFrame, keep: tuple[str, ...] = tuple(KEY)) -> DataFrame:
    """``keep`` columns plus ``value``, the bare binary record of the six fields."""
    return archived.select(*keep, encode_columns().alias("value"))


def resent_groups(envelopes: DataFrame) -> DataFrame:
    """topic, partition, offset, email, n_copies: one row per group of producer re-sends.

    Messages are copies when topic, partition, key bytes and value bytes are equal (null keys
    match). The group keeps its lowest offset. A group is aggregated map-side before the
    shuffle, so even a huge group moves only one partial row per task, and is decoded once.
    """
    groups = distinct_messages(envelopes.select(*KEY, "key", "value")) \
        .groupBy("topic", "partition", "key", "value") \
        .agg(F.min("offset").alias("offset"), F.count(F.lit(1)).alias("n_copies"))
    return decode_records(groups).where(F.col("outcome").isin(*VALID_OUTCOMES)) \
        .select(*KEY, "email", "n_copies")


def duplicate_payload_report(envelopes: DataFrame) -> DataFrame:
    """topic, partition, n_rows, n_messages, n_null_values, n_distinct_values.

    Two aggregation levels instead of several distinct counts: rows, whose repeats are whole
    copies, collapse to one per offset first, then per partition; the distinct payload count is the only distinct aggregate left.
    """
    per_offset = envelopes.groupBy(*KEY, "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
        F.count_distinct("value").alias("n_distinct_values"))


def late_messages(envelopes: DataFrame, max_lateness_seconds: int = 3600,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """topic, partition, offset, timestamp, max_earlier, lateness_seconds of late messages.

    ``max_earlier`` is the greatest timestamp among messages of the same topic partition with a
    smaller offset; a message is late when it falls more than ``max_lateness_seconds`` behind.
    The running maximum is bucketed by offset, so a hot partition is spread over many tasks.
    """
    msgs = distinct_messages(envelopes.select(*KEY, "timestamp"))
    scanned = greatest_before(msgs, ["topic", "partition"], [F.col("offset")], F.col("timestamp"),
                              offset_bucket(F.col("offset"), bucket_width), "max_earlier")
    lateness = (F.unix_micros("max_earlier") - F.unix_micros("timestamp")).cast("double") / 1e6
    return scanned.withColumn("lateness_seconds", lateness) \
        .where(F.col("lateness_seconds") > max_lateness_seconds) \
        .select(*KEY, "timestamp", "max_earlier", "lateness_seconds")


def activity_per_email(archived: DataFrame) -> DataFrame:
    """email, n_messages, first_seen, last_seen, n_addresses, mean_session_length, max_membership.

    Count, min, max and mean combine map-side, so the sender that sends a tenth of all messages
    reaches the shuffle as one partial row per task; the distinct address count is planned as
    a two-level aggregate with the same property.
    """
    session = F.col("avg_session_length")
    return archived.groupBy("email").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("address").alias("n_addresses"),
        F.avg(F.when(~F.isnan(session), session)).alias("mean_session_length"),
        F.max("length_of_membership").alias("max_membership"))


def approx_distinct_emails_per_day(archived: DataFrame, rsd: float = 0.01) -> DataFrame:
    """topic, day, n_messages, approx_emails (HyperLogLog++ with relative error ``rsd``)."""
    return archived.groupBy("topic", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("email", rsd).alias("approx_emails"))


def approx_session_quantiles(archived: DataFrame, accuracy: int = 10000) -> DataFrame:
    """address, n, p50, p90 of non-NaN session lengths (rank error at most n / accuracy)."""
    session = F.col("avg_session_length")
    rows = archived.where(~F.isnan(session))
    q = F.percentile_approx(session, [0.5, 0.9], accuracy)
    return rows.groupBy("address").agg(F.count(F.lit(1)).alias("n"), q.alias("q")) \
        .select("address", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def heavy_hitter_candidates(values: DataFrame, column: str, counters: int) -> DataFrame:
    """Per input partition, a Misra-Gries summary of ``column``: at most ``counters`` values with
    counts that undercount by at most (partition rows) / (counters + 1).

    Each partition also reports its row count, in ``rows`` of a row without a value, so the total
    needs no second pass over the input.
    """
    import pandas as pd

    def summarize(batches):
        counts, n = None, 0
        for batch in batches:
            n += len(batch)
            vc = batch[column].value_counts(dropna=False)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > counters:
                cut = counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({column: [None], "count": [0], "rows": [n]})
        if counts is not None and len(counts):
            yield pd.DataFrame({column: counts.index.astype(object),
                                "count": counts.values.astype("int64"), "rows": 0})

    return values.select(column).mapInPandas(summarize, f"{column} string, count long, rows long")


def approx_heavy_senders(archived: DataFrame, share: float = 0.01, counters: int = 2000,
                         ) -> DataFrame:
    """email, approx_count of senders holding at least ``share`` of all valid messages.

    Each task reduces its rows to a Misra-Gries summary of ``counters`` values; the summaries
    are summed per email. A sender's summed estimate undercounts it by at most N / (counters+1),
    so every sender at ``share`` or above is found, and senders are reported when the estimate
    reaches ``share`` minus that bound. Only summaries are shuffled, never every distinct email;
    they are kept while the total is read from them.
    """
    slack = 1.0 / (counters + 1)
    summaries = heavy_hitter_candidates(archived, "email", counters).persist()
    total = summaries.agg(F.sum("rows")).first()[0] or 0
    merged = summaries.groupBy("email").agg(F.sum("count").alias("approx_count"))
    least = F.lit(max((share - slack) * total, 1.0))
    return merged.where(F.col("approx_count") >= least) \
        .select("email", F.col("approx_count").cast("long").alias("approx_count"))


def latest_per_email(archived: DataFrame) -> DataFrame:
    """email, the other five fields of its latest message, last_seen and n_messages.

    Latest is the greatest timestamp, then offset, partition and topic. A max over a struct led
    by those columns combines map-side, so the hot sender costs one partial row per task.
    """
    order = [F.col("timestamp"), F.col("offset"), F.col("partition"), F.col("topic")]
    latest = F.max(F.struct(*order, *[F.col(c) for c in RECORD_COLUMNS[1:]]))
    return archived.groupBy("email").agg(latest.alias("l"), F.count(F.lit(1)).alias("n_messages")) \
        .select("email", *[F.col(f"l.{c}").alias(c) for c in RECORD_COLUMNS[1:]],
                F.col("l.timestamp").alias("last_seen"), "n_messages")


def both_models_score(archived: DataFrame, model_a, model_b) -> DataFrame:
    """address, n_scored, mean_diff, max_abs_diff of model b minus model a per country."""
    diff = model_b.prediction() - model_a.prediction()
    both = archived.where(model_a.scorable() & model_b.scorable())
    return both.groupBy("address").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg(diff).alias("mean_diff"),
        F.max(F.abs(diff)).alias("max_abs_diff"))

