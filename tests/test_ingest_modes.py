"""Ingest with several message schemas, and with no tolerance for messages that cannot be decoded."""

import pytest
from pyspark.errors import StreamingQueryException

from spendcast.plans import ingest_reports, stream_reports
from spendcast.schema import DEVICE_RECORD_AVRO_SCHEMA, RECORD_AVRO_SCHEMA, RECORD_COLUMNS
from spendcast.sources.messages import Topic
from spendcast.streaming import jobs, sinks

from conftest import sf_dir
from test_streams import envelope, record, write_topic


def test_newer_schema_keeps_its_field_and_older_messages_lack_it(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    # Made-up messages: six fields; a device after them; a device that is cut short; junk.
    values = [record(0), record(1) + b"\x0aphone", record(2) + b"\x0aph", b"\x01"]
    write_topic(spark, topic.path, [[envelope(k, k, value) for k, value in enumerate(values)]])
    paths = jobs.IngestPaths.under(f"{tmp_dir}/run")
    options = jobs.StreamOptions(schemas=(DEVICE_RECORD_AVRO_SCHEMA, RECORD_AVRO_SCHEMA))
    sinks.supervise(jobs.start_ingest(spark, topic, paths, options))
    found = sinks.read_archive(spark, paths.archive, options.archive_schema).collect()
    assert {x.offset: x.device for x in found} == {0: None, 1: "phone", 2: None}
    assert all(x.email == f"user{x.offset}@example.com" for x in found)
    bad = sinks.read_archive(spark, paths.quarantine, jobs.QUARANTINE_SCHEMA).collect()
    assert [(x.offset, x.reason) for x in bad] == [(3, "malformed")]


def test_mixed_schemas_archive_the_same_messages(spark):
    folder = sf_dir("sf0.001")
    mixed = ingest_reports.ingest_mixed_schemas(spark, folder)
    assert mixed.where("device is not null").count() > 0
    plain = stream_reports.ingest_messages(spark, folder)
    columns = ["topic", "partition", "offset", *RECORD_COLUMNS]
    assert mixed.count() == plain.count()
    assert mixed.select(columns).exceptAll(plain.select(columns)).count() == 0


def test_strict_ingest_fails_and_keeps_earlier_batches(spark, tmp_dir):
    topic = Topic.files(f"{tmp_dir}/topic")
    write_topic(spark, topic.path, [[envelope(0, 0, record(0))],
                                    [envelope(1, 1, record(1)), envelope(2, 2, b"junk")]])
    paths = jobs.IngestPaths.under(f"{tmp_dir}/run")
    options = jobs.StreamOptions(max_per_trigger=1, on_invalid="fail")
    with pytest.raises(StreamingQueryException, match=jobs.UNDECODABLE):
        sinks.supervise(jobs.start_ingest(spark, topic, paths, options))
    found = sinks.read_archive(spark, paths.archive, jobs.ARCHIVE_SCHEMA).collect()
    assert [x.offset for x in found] == [0]


def test_strict_ingest_of_each_topic(spark, tmp_dir):
    rows = [envelope(0, 0, record(0)), envelope(0, 0, None, topic="other")]
    write_topic(spark, f"{tmp_dir}/web_messages.parquet", [rows])
    found = ingest_reports.ingest_fail_on_invalid(spark, tmp_dir).collect()
    assert {tuple(x) for x in found} == {("other", True, 0), ("web-activity", False, 1)}


def test_restarted_ingest_archives_what_an_uninterrupted_one_does(spark):
    folder = sf_dir("sf0.001")
    found = ingest_reports.stream_restart_equivalence(spark, folder).collect()
    archived = {(x.topic, x.partition): x["count"] for x in
                stream_reports.ingest_messages(spark, folder).groupBy("topic", "partition").count()
                .collect()}
    assert {(x.topic, x.partition): x.n_restarted for x in found if x.n_restarted} == archived
    assert all(x.n_uninterrupted == x.n_restarted and x.n_differing == 0 for x in found)
    assert 0 < sum(x.n_before_stop for x in found) < sum(archived.values())
