import re

import pytest
from pyspark.errors import StreamingQueryException

from spendcast.operators.linear_model import LinearModel
from spendcast.operators.messages import archive_rows
from spendcast.schema import ENVELOPE_SCHEMA
from spendcast.sources.messages import Topic, read_messages
from spendcast.streaming import jobs, sinks
from spendcast.streaming.delivery import (
    FINISHED,
    Delivery,
    audit_delivery,
    read_attempts,
    read_delivery,
)
from spendcast.versions import files_under

from test_streams import SEGMENTS, write_topic

COLUMNS = jobs.PREDICTIONS_SCHEMA
MODEL = LinearModel("yearly_amount_spent", "address", ("USA", "UK"), ("time_on_app",), (10.0, 2.0), 40.0)


def run(spark, topic, delivery, checkpoint):
    sinks.supervise([jobs.start_delivery(spark, topic, MODEL, delivery, checkpoint,
                                         jobs.StreamOptions(max_per_trigger=1))])


@pytest.mark.parametrize("failing", [0, 1, 2])
def test_failed_and_repeated_batches_are_delivered_once(spark, tmp_dir, failing):
    topic, path = Topic.files(f"{tmp_dir}/topic"), f"{tmp_dir}/out"
    write_topic(spark, topic.path, SEGMENTS)
    seen = []

    def check(written):
        seen.append(written.count())
        if len(seen) > failing:
            raise RuntimeError("made-up failure")

    for files in (6, 3):  # the same batch fails twice
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            run(spark, topic, Delivery(path, files=files, check=check), f"{tmp_dir}/checkpoint")
        # Readers see the batches before it, and nothing of the failed one.
        assert len(files_under(spark, f"{path}/{FINISHED}")) == failing
        assert read_delivery(spark, path, COLUMNS).count() == sum(seen[:failing])
    run(spark, topic, Delivery(path, files=1), f"{tmp_dir}/checkpoint")

    want, _ = MODEL.score(archive_rows(read_messages(spark, topic)))
    delivered = read_delivery(spark, path, COLUMNS)
    assert sorted(delivered.collect()) == sorted(want.select(*COLUMNS.fieldNames()).collect())
    written = read_attempts(spark, path, COLUMNS)
    assert written.count() == delivered.count() + seen[failing] + seen[failing + 1]
    audit = audit_delivery(read_messages(spark, topic), want, delivered, written).collect()
    assert sorted(r.partition for r in audit) == [0, 1]
    assert all(r.n_wrong == 0 and r.n_delivered == r.n_scored > 0 for r in audit)


def test_batch_delivered_before_the_job_failed_is_not_written_again(spark, tmp_dir):
    rows = spark.range(5)
    delivery = Delivery(f"{tmp_dir}/out")
    delivery.save(rows, "parquet", "r1", 0)
    delivery.save(rows, "parquet", "r1", 0)
    delivery.save(rows.where("id < 0"), "parquet", "r1", 1)
    delivery.save(rows, "parquet", "r2", 0)
    assert read_attempts(spark, delivery.path, rows.schema).count() == 10
    assert read_delivery(spark, delivery.path, rows.schema).count() == 10


def test_partitioned_json_delivery(spark, tmp_dir):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "kind string, n int")
    delivery = Delivery(f"{tmp_dir}/out", partition_by=("kind",))
    assert read_delivery(spark, delivery.path, rows.schema, "json").count() == 0
    delivery.save(rows, "json", "r1", 0)
    found = read_delivery(spark, delivery.path, rows.schema, "json")
    assert {tuple(r) for r in found.collect()} == {("a", 1), ("b", 2), (None, 3)}


def test_audit_counts_missing_repeated_and_stale_rows(spark):
    messages = spark.createDataFrame(
        [("t", p, o, None, 0, None, None) for p, o in ((0, 1), (0, 2), (0, 3), (1, 1), (2, 1))],
        ENVELOPE_SCHEMA)
    want = [("t", 0, 1, "a", "UK", 1.0), ("t", 0, 2, "a", None, 2.0), ("t", 0, 3, "b", "UK", 3.0),
            ("t", 1, 1, "c", "UK", 4.0)]
    got = [("t", 0, 1, "a", "UK", 1.0 + 1e-12), ("t", 0, 1, "a", "UK", 1.0),  # repeated
           ("t", 0, 2, "a", None, 2.0),
           ("t", 1, 1, "c", "UK", 4.5),   # stale, and so the right one is missing
           ("t", 1, 9, "d", "UK", 1.0)]   # no such prediction
    delivered = spark.createDataFrame(got, COLUMNS)
    audit = audit_delivery(messages, spark.createDataFrame(want, COLUMNS), delivered, delivered)
    assert {tuple(r) for r in audit.collect()} == {
        ("t", 0, 3, 3, 3, 2), ("t", 1, 1, 2, 2, 3), ("t", 2, 0, 0, 0, 0)}


def test_audit_of_a_long_topic_joins_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr("spendcast.sources.messages.MESSAGES_PER_TASK", 10)
    rows = spark.createDataFrame([("t", 0, i, "a", "UK", 1.0) for i in range(200)], COLUMNS)
    audit = audit_delivery(rows, rows, rows, rows)
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(topic#\d+, partition#\d+, offset#\d+L, 21\)", plan)) == 2
    assert [tuple(x) for x in audit.collect()] == [("t", 0, 200, 200, 200, 0)]
