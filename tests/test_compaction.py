"""Compaction of an archive while it grows."""

from collections import Counter

from spendcast.plans import ingest_reports, stream_reports
from spendcast.sources.messages import Topic
from spendcast.streaming import jobs, sinks
from spendcast.streaming.compaction import compact_archive, file_counts

from conftest import sf_dir
from test_streams import OPTS, SEGMENTS, write_topic


def rows(spark, paths):
    found = sinks.read_archive(spark, paths.archive, jobs.DAY_ARCHIVE_SCHEMA).collect()
    return Counter(map(repr, found))  # NaN equals itself as text


def test_archive_keeps_every_row_once(spark, tmp_dir):
    topic, paths = Topic.files(f"{tmp_dir}/topic"), jobs.IngestPaths.under(f"{tmp_dir}/run")
    write_topic(spark, topic.path, SEGMENTS[:2])
    sinks.supervise(jobs.start_ingest(spark, topic, paths, OPTS, partition_by_day=True))
    before = rows(spark, paths)
    old_files = file_counts(spark, paths.archive, jobs.DAY_ARCHIVE_SCHEMA).first().n_files
    for _ in range(2):
        compact_archive(spark, paths.archive, jobs.DAY_ARCHIVE_SCHEMA)
        assert rows(spark, paths) == before
    assert file_counts(spark, paths.archive, jobs.DAY_ARCHIVE_SCHEMA).first().n_files == 1 < old_files
    write_topic(spark, topic.path, SEGMENTS[2:])
    sinks.supervise(jobs.start_ingest(spark, topic, paths, OPTS, partition_by_day=True))
    grown = rows(spark, paths)
    assert sum(grown.values()) == sum(before.values()) + 9 and before <= grown
    compact_archive(spark, paths.archive, jobs.DAY_ARCHIVE_SCHEMA)
    assert rows(spark, paths) == grown


def test_batch_adds_one_file_to_each_day(spark, tmp_dir):
    days = spark.range(0, 4000, 1, 8).selectExpr(
        "id", "date_add(date'2026-03-01', cast(id % 5 as int)) as event_date")
    sinks.Output(f"{tmp_dir}/out", partition_by=("event_date",)).save(days, "parquet", "r1", 0)
    found = file_counts(spark, f"{tmp_dir}/out", days.schema).collect()
    assert [(x.n_rows, x.n_files) for x in found] == [(800, 1)] * 5


def test_report_counts_rows_and_files(spark):
    found = ingest_reports.compacted_archive(spark, sf_dir("sf0.01")).collect()
    archive = stream_reports.ingest_partitioned_by_day(spark, sf_dir("sf0.01"))
    assert {x.event_date: x.n_rows for x in found} == {
        x.event_date: x["count"] for x in archive.groupBy("event_date").count().collect()}
    assert all(1 <= x.n_files_after <= x.n_files_before for x in found)
    assert any(x.n_files_after < x.n_files_before for x in found)
