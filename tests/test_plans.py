"""Shape of the physical plans the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from spendcast.operators import messages as M
from spendcast.operators.offsets import covered_ranges, uncommitted
from spendcast.plans import message_reports, record_reports
from spendcast.sources.tables import read_table

from conftest import sf_dir

FOLDER = sf_dir("sf0.01")


def plan_of(df) -> str:
    """The static physical plan, with every field listed (adaptive execution may refine it)."""
    spark = df.sparkSession
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled",
                                             "spark.sql.debug.maxToStringFields",
                                             "spark.sql.maxMetadataStringLength")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
        spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    df.write.format("noop").mode("overwrite").save()
    return plan


def test_registry_scoring_is_one_narrow_stage(spark):
    plan = plan_of(record_reports.score_with_saved_model(spark, FOLDER))
    assert "Exchange" not in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "email" not in schema and "yearly_amount_spent" not in schema


def test_training_scan_prunes_columns_and_pushes_null_filters(spark):
    run_df = read_table(spark, FOLDER, "activity_records").select("record_id", "address")
    plan = plan_of(run_df.where(F.col("address").isNotNull()))
    assert "ReadSchema: struct<record_id:bigint,address:string>" in plan
    assert "IsNotNull(address)" in plan


def test_per_sender_aggregates_combine_before_the_shuffle(spark):
    plan = plan_of(message_reports.activity_per_email(spark, FOLDER))
    assert "partial_count" in plan and "partial_min" in plan
    assert "SortAggregate" not in plan


def test_batch_deduplication_is_a_hash_aggregate(spark):
    plan = plan_of(M.archive_rows(message_reports.envelopes(spark, FOLDER)))
    assert "SortAggregate" not in plan
    assert re.search(r"HashAggregate\(keys=\[[^\]]*offset[^\]]*\], functions=\[\]", plan)
    exchanges = re.findall(r"Exchange (\w+\([^)]*\))", plan)
    assert len(exchanges) <= 1      # the key hash, which the distinct reuses


def test_ordered_scans_window_by_offset_bucket(spark):
    plan = plan_of(message_reports.late_message_report(spark, FOLDER))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows and all("__bucket" in w or "partition" in w for w in windows)
    inside = [w for w in windows if "__bucket" in w]
    assert inside, "the per-message window must be partitioned by bucket as well as partition"


def test_resume_join_is_an_equi_join_on_the_bucket(spark):
    ranges = covered_ranges(read_table(spark, FOLDER, "ingest_commits"))
    msgs = message_reports.envelopes(spark, FOLDER).select("topic", "partition", "offset")
    plan = plan_of(uncommitted(msgs, ranges))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert re.search(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin) \[[^\]]*__bucket", plan)


def test_decoding_moves_no_rows_and_decodes_once(spark):
    plan = plan_of(message_reports.decode_messages(spark, FOLDER))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_payload_reports_use_hash_aggregates(spark):
    for report in (message_reports.dedupe_resent_messages, message_reports.duplicate_payload_report):
        assert "SortAggregate" not in plan_of(report(spark, FOLDER))
