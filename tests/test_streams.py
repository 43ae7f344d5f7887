import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from spendcast.functions.event_time import utc_hour
from spendcast.operators import messages as M
from spendcast.operators.linear_model import LinearModel
from spendcast.operators.offsets import covered_ranges
from spendcast.schema import ENVELOPE_SCHEMA, RECORD_COLUMNS
from spendcast.sources.messages import Topic, read_messages
from spendcast.streaming import jobs, sinks

from plain_avro import write_record

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def envelope(offset, minutes, value, partition=0, key=None, topic="web-activity"):
    return (topic, partition, offset, T0 + dt.timedelta(minutes=minutes), 0, key, value)


def record(i, email=None, address="USA"):
    return write_record(email or f"user{i % 7}@example.com", address, 20.0 + i, 10.0 + i % 3,
                        35.0, 100 + i)


# Made-up message files: three segments of a topic, with junk values, a replayed row and a
# message whose timestamp is far behind its neighbours.
SEGMENTS = [
    [envelope(o, o * 10, record(o)) for o in range(0, 8)] + [envelope(8, 85, None)],
    [envelope(9, 95, b""), envelope(10, 100, b'{"Email": "x"}'), envelope(11, 5, record(11)),
     envelope(3, 30, record(3))] + [envelope(o, o * 10, record(o, address="UK"), partition=1)
                                    for o in range(0, 6)],
    [envelope(o, o * 10, record(o, email="probe@example.com")) for o in range(12, 20)]
    + [envelope(20, 200, record(20) + b"\x04ab")],
]


def write_topic(spark, path, segments):
    for rows in segments:
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def all_rows(segments):
    return [r for seg in segments for r in seg]


OPTS = jobs.StreamOptions(max_per_trigger=1)


def test_ingest_equals_batch_archive_and_quarantine_covers_the_rest(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS)
    paths = jobs.IngestPaths.under(f"{tmp_dir}/run")
    queries = jobs.start_ingest(spark, topic, paths, OPTS)
    sinks.supervise(queries)
    assert queries[0].lastProgress["batchId"] >= 2
    archived = sinks.read_archive(spark, paths.archive, jobs.ARCHIVE_SCHEMA)
    batch = M.archive_rows(read_messages(spark, topic))
    assert sorted(archived.collect()) == sorted(batch.select(*archived.columns).collect())
    keys = {(r.topic, r.partition, r.offset) for r in archived.collect()}
    bad = {(r.topic, r.partition, r.offset): r.reason
           for r in sinks.read_archive(spark, paths.quarantine, jobs.QUARANTINE_SCHEMA).collect()}
    every = {(r[0], r[1], r[2]) for r in all_rows(SEGMENTS)}
    assert keys.isdisjoint(bad) and keys | set(bad) == every
    assert bad[("web-activity", 0, 8)] == "null_value"
    assert bad[("web-activity", 0, 9)] == "empty"
    assert bad[("web-activity", 0, 10)] == "malformed"


def test_restart_adds_only_new_messages(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS[:2])
    paths = jobs.IngestPaths.under(f"{tmp_dir}/run")
    sinks.supervise(jobs.start_ingest(spark, topic, paths, OPTS))
    first = sinks.read_archive(spark, paths.archive, jobs.ARCHIVE_SCHEMA).count()
    sinks.supervise(jobs.start_ingest(spark, topic, paths, OPTS))
    assert sinks.read_archive(spark, paths.archive, jobs.ARCHIVE_SCHEMA).count() == first
    # The new segment also replays an envelope row the first run archived.
    write_topic(spark, topic.path, [SEGMENTS[2] + [envelope(1, 10, record(1))]])
    sinks.supervise(jobs.start_ingest(spark, topic, paths, OPTS))
    archived = sinks.read_archive(spark, paths.archive, jobs.ARCHIVE_SCHEMA)
    batch = M.archive_rows(read_messages(spark, topic))
    assert archived.count() == batch.count()
    assert archived.select("topic", "partition", "offset").distinct().count() == archived.count()


def test_latest_per_email_stream_equals_batch(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS)
    q = jobs.start_latest_per_email(spark, topic, f"{tmp_dir}/changes", f"{tmp_dir}/cp", OPTS)
    sinks.supervise([q])
    got = sinks.latest_rows(spark, f"{tmp_dir}/changes", ["email"])
    batch = M.latest_per_email(M.archive_rows(read_messages(spark, topic), extra=("timestamp",)))
    assert sorted(got.select(*batch.columns).collect()) == sorted(batch.collect())
    late = [r for r in got.collect() if r.email == "user4@example.com"][0]
    assert late.n_messages == 3


def test_hourly_counts_stream_equals_batch(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS)
    q = jobs.start_hourly_counts(spark, topic, f"{tmp_dir}/changes", f"{tmp_dir}/cp", OPTS)
    sinks.supervise([q])
    got = jobs.hourly_counts(spark, f"{tmp_dir}/changes")
    decoded = M.decode_records(read_messages(spark, topic).dropDuplicates(
        ["topic", "partition", "offset"]))
    ok = F.col("outcome").isin("ok", "trailing_bytes")
    want = decoded.groupBy("topic", utc_hour(F.col("timestamp")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(ok).alias("n_valid"),
        F.count_distinct(F.when(ok, F.col("email"))).alias("n_emails"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_ingest_and_score_equals_batch_scoring(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS)
    model = LinearModel("yearly_amount_spent", "address", ("USA", "INDIA", "UK"),
                        ("avg_session_length", "time_on_app", "time_on_website",
                         "length_of_membership"), (10.0, -5.0, 2.0, 3.0, 0.5, 0.25), 40.0)
    paths = jobs.IngestPaths.under(f"{tmp_dir}/run")
    sinks.supervise(jobs.start_ingest_and_score(spark, topic, model, paths, OPTS))
    scored, rejected = model.score(M.archive_rows(read_messages(spark, topic)))
    got = sinks.read_archive(spark, paths.predictions, jobs.PREDICTIONS_SCHEMA)
    assert sorted(got.collect()) == sorted(scored.select(*got.columns).collect())
    assert sinks.read_archive(spark, paths.unscorable, jobs.UNSCORABLE_SCHEMA).count() == rejected.count()


class FailingWriter:
    def open(self, partition_id, epoch_id):
        return True

    def process(self, row):
        raise RuntimeError("made-up failure for the test")

    def close(self, error):
        pass


def test_supervise_stops_other_sinks_when_one_fails(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS)
    stream = jobs.valid(jobs.decoded_stream(spark, topic, jobs.StreamOptions(available_now=False)))
    healthy = sinks.archive(stream.select(*RECORD_COLUMNS), f"{tmp_dir}/a", f"{tmp_dir}/cp_a",
                            available_now=False, processing_time="1 second")
    failing = sinks.for_each(stream, FailingWriter(), f"{tmp_dir}/cp_b", available_now=False)
    with pytest.raises(Exception):
        sinks.supervise([healthy, failing])
    assert not healthy.isActive and not failing.isActive


def test_stream_scored_with_saved_pipeline_equals_batch(spark, tmp_dir):
    from spendcast.operators.features import RegressionSpec, with_label
    from spendcast.operators.regression import PipelineScorer, fit_regression

    spec = RegressionSpec()
    # Made-up training rows for a small model over the test topic's countries.
    rows = [(f"u{i}", ("USA", "UK", "INDIA")[i % 3], 20.0 + i % 7, 10.0 + i % 5, 30.0 + i % 4,
             100 + 13 * i, 500.0 + 3 * i + (i % 3) * 20) for i in range(60)]
    train = with_label(spark.createDataFrame(
        rows, "email string, address string, avg_session_length double, time_on_app double, "
              "time_on_website double, length_of_membership int, yearly_amount_spent double"),
        spec.label)
    fit_regression(train, spec).save(f"{tmp_dir}/model")
    scorer = PipelineScorer.load(f"{tmp_dir}/model", spec)
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS)
    paths = jobs.IngestPaths.under(f"{tmp_dir}/run")
    sinks.supervise(jobs.start_ingest_and_score(spark, topic, scorer, paths, OPTS))
    scored, rejected = scorer.score(M.archive_rows(read_messages(spark, topic)))
    got = sinks.read_archive(spark, paths.predictions, jobs.PREDICTIONS_SCHEMA)
    assert got.count() > 0
    assert sorted(got.collect()) == sorted(scored.select(*got.columns).collect())
    assert sinks.read_archive(spark, paths.unscorable, jobs.UNSCORABLE_SCHEMA).count() == rejected.count()


def test_watermarked_counts_drop_messages_later_than_the_watermark(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    early = [envelope(o, 60 * o + 5, record(o)) for o in range(6)]      # hours 0 to 5
    later = [envelope(6, 60 * 6 + 5, record(6))]                          # hour 6
    # Made-up late arrival: an hour-0 message two micro-batches after hour 5 was seen.
    late = [envelope(7, 10, record(7)), envelope(8, 60 * 8 + 5, record(8))]
    write_topic(spark, topic.path, [early, later, late])
    q = jobs.start_watermarked_hourly_counts(spark, topic, f"{tmp_dir}/out", f"{tmp_dir}/cp",
                                             options=OPTS)
    sinks.supervise([q])
    dropped = sum(op.get("numRowsDroppedByWatermark", 0)
                  for p in q.recentProgress for op in p["stateOperators"])
    got = {r.window_start.hour: r.n_messages for r in spark.read.parquet(f"{tmp_dir}/out").collect()}
    assert dropped >= 1
    assert got[0] == 1                 # the late hour-0 message was dropped
    assert all(got[h] == 1 for h in range(1, 7))
    assert 8 not in got                # its hour is not closed by the watermark yet


def test_hourly_counts_survive_a_restart(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS[:2])
    args = (spark, topic, f"{tmp_dir}/changes", f"{tmp_dir}/cp", OPTS)
    sinks.supervise([jobs.start_hourly_counts(*args)])
    write_topic(spark, topic.path, SEGMENTS[2:])
    sinks.supervise([jobs.start_hourly_counts(*args)])
    got = jobs.hourly_counts(spark, f"{tmp_dir}/changes")
    once = f"{tmp_dir}/once"
    sinks.supervise([jobs.start_hourly_counts(spark, topic, f"{once}/changes", f"{once}/cp", OPTS)])
    assert sorted(got.collect()) == sorted(jobs.hourly_counts(spark, f"{once}/changes").collect())


def test_foreach_delivers_every_scored_row_once(spark, tmp_dir):
    from spendcast.plans.stream_reports import DELIVERED_SCHEMA

    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS)
    model = LinearModel("yearly_amount_spent", "address", ("USA", "UK"),
                        ("avg_session_length", "time_on_app", "time_on_website",
                         "length_of_membership"), (1.0, 2.0, 3.0, 4.0, 5.0), 6.0)
    scored, _ = model.score(jobs.valid(jobs.decoded_stream(spark, topic, OPTS)))
    writer = sinks.JsonLinesWriter(f"{tmp_dir}/delivered", DELIVERED_SCHEMA.fieldNames())
    sinks.supervise([sinks.for_each(scored, writer, f"{tmp_dir}/cp")])
    got = spark.read.schema(DELIVERED_SCHEMA).json(f"{tmp_dir}/delivered/*.json")
    want, _ = model.score(M.archive_rows(read_messages(spark, topic)))
    assert sorted(got.collect()) == sorted(want.select(*DELIVERED_SCHEMA.fieldNames()).collect())


@pytest.mark.parametrize("mode", ["horizon", "state", "none"])
def test_dedupe_modes(spark, tmp_dir, mode):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS)
    opts = jobs.StreamOptions(max_per_trigger=1, dedupe=mode, dedupe_horizon="30 days")
    paths = jobs.IngestPaths.under(f"{tmp_dir}/run")
    sinks.supervise(jobs.start_ingest(spark, topic, paths, opts))
    archived = sinks.read_archive(spark, paths.archive, jobs.ARCHIVE_SCHEMA)
    batch = M.archive_rows(read_messages(spark, topic))
    if mode != "none":              # the replayed row is within the horizon, so it is dropped
        assert sorted(archived.collect()) == sorted(batch.select(*archived.columns).collect())
    else:                           # every envelope row is archived as it arrives
        valid_rows = M.decode_messages(read_messages(spark, topic), keep=("offset",))
        assert archived.count() == valid_rows.count() == batch.count() + 1


def test_new_checkpoint_appends_to_the_same_archive(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS[:1])
    paths = jobs.IngestPaths.under(f"{tmp_dir}/run")
    model = LinearModel("yearly_amount_spent", "address", ("USA", "UK"), ("time_on_app",),
                        (10.0, 2.0), 40.0)
    sinks.supervise(jobs.start_ingest_and_score(spark, topic, model, paths, OPTS))
    # The first run committed offsets 0 to 8 of partition 0; the next one knows only that.
    committed = covered_ranges(spark.createDataFrame(
        [(0, "web-activity", 0, 0, 9, T0)], "batch_id long, topic string, partition int, "
        "start_offset long, end_offset long, committed_at timestamp"))
    write_topic(spark, topic.path, SEGMENTS[1:])
    paths.checkpoints = f"{tmp_dir}/new-checkpoints"
    sinks.supervise(jobs.start_ingest_and_score(spark, topic, model, paths, OPTS,
                                                committed_ranges=committed))
    rows = M.archive_rows(read_messages(spark, topic))
    archived = sinks.read_archive(spark, paths.archive, jobs.ARCHIVE_SCHEMA)
    assert sorted(archived.collect()) == sorted(rows.select(*archived.columns).collect())
    scored, _ = model.score(rows)
    got = sinks.read_archive(spark, paths.predictions, jobs.PREDICTIONS_SCHEMA)
    assert sorted(got.collect()) == sorted(scored.select(*got.columns).collect())


def test_lost_checkpoint_does_not_overwrite_the_archive(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS[:1])
    paths = jobs.IngestPaths.under(f"{tmp_dir}/run")
    sinks.supervise(jobs.start_ingest(spark, topic, paths, OPTS))
    os.rename(paths.checkpoints, f"{tmp_dir}/lost")
    committed = spark.createDataFrame(
        [("web-activity", 0, 0, 9)], "topic string, partition int, start_offset long, end_offset long")
    write_topic(spark, topic.path, SEGMENTS[1:])
    options = replace(OPTS, starting_offsets={"web-activity": {0: 9}})
    sinks.supervise(jobs.start_ingest(spark, topic, paths, options, committed_ranges=committed))
    archived = sinks.read_archive(spark, paths.archive, jobs.ARCHIVE_SCHEMA)
    rows = M.archive_rows(read_messages(spark, topic))
    assert sorted(archived.collect()) == sorted(rows.select(*archived.columns).collect())


def test_starting_offsets_reach_the_scan(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, SEGMENTS)
    read = read_messages(spark, topic, starting_offsets={"web-activity": {0: 12}})
    assert {(x.partition, x.offset) for x in read.collect()} == {
        *((0, o) for o in range(12, 21)), *((1, o) for o in range(6))}
    assert "PushedFilters: [Or(" in read._jdf.queryExecution().executedPlan().toString()


def test_day_archive_of_a_topic_without_valid_messages_is_empty(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, [[envelope(0, 0, b""), envelope(1, 1, None)]])
    paths = jobs.IngestPaths.under(f"{tmp_dir}/run")
    sinks.supervise(jobs.start_ingest(spark, topic, paths, OPTS, partition_by_day=True))
    assert sinks.read_archive(spark, paths.archive, jobs.DAY_ARCHIVE_SCHEMA).count() == 0


def test_row_writer_takes_a_uri(tmp_dir):
    for folder in (f"file://{tmp_dir}/a", f"file:{tmp_dir}/b", f"{tmp_dir}/c"):
        writer = sinks.JsonLinesWriter(folder, ["x"])
        assert writer.open(3, 1)
        writer.process({"x": "é"})
        writer.close(None)
        with open(f"{tmp_dir}/{folder[-1]}/epoch-1-part-3.json", encoding="utf-8") as f:
            assert f.read() == '{"x": "\\u00e9"}\n'
