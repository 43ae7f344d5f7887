import collections
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendcast.operators import messages as M
from spendcast.operators.linear_model import load_model
from spendcast.plans import export_reports, message_reports, record_reports
from spendcast.sources.tables import read_table

from conftest import sf_dir
from plain_avro import read_record, write_record

FOLDER = sf_dir("sf0.01")


@pytest.fixture(scope="module")
def plain():
    """Messages decoded in plain Python: distinct keys, outcomes and fields."""
    table = pq.read_table(f"{FOLDER}/web_messages.parquet").to_pylist()
    distinct = {}
    for r in table:
        distinct[(r["topic"], r["partition"], r["offset"])] = r
    decoded = {}
    for key, r in distinct.items():
        outcome, fields = read_record(r["value"])
        decoded[key] = (outcome, fields, r)
    return table, decoded


def valid(decoded):
    return {k: v for k, v in decoded.items() if v[0] in ("ok", "trailing_bytes")}


def test_quarantine_and_archive_split_every_key(spark, plain):
    _, decoded = plain
    archived = {(r.topic, r.partition, r.offset)
                for r in message_reports.archived(spark, FOLDER).collect()}
    bad = {(r.topic, r.partition, r.offset): r.reason
           for r in message_reports.quarantine_bad_messages(spark, FOLDER).collect()}
    assert archived == set(valid(decoded))
    assert archived.isdisjoint(bad) and archived | set(bad) == set(decoded)
    assert all(decoded[k][0] == reason for k, reason in bad.items())


def test_decode_error_summary_matches_plain_reader(spark, plain):
    _, decoded = plain
    want = collections.Counter((k[0], v[0]) for k, v in decoded.items())
    got = {(r.topic, r.outcome): r.n_messages
           for r in message_reports.decode_error_summary(spark, FOLDER).collect()}
    assert got == dict(want)


def test_reencoded_value_is_the_leading_record(spark, plain):
    _, decoded = plain
    for r in message_reports.reencode_archive_messages(spark, FOLDER).collect():
        _, fields, original = decoded[(r.topic, r.partition, r.offset)]
        value = bytes(r.value)
        assert value == write_record(*fields)
        assert bytes(original["value"]).startswith(value)


def test_resent_groups_match_brute_force(spark, plain):
    _, decoded = plain
    groups = collections.defaultdict(list)
    for (topic, part, off), (_, fields, r) in valid(decoded).items():
        key = None if r["key"] is None else bytes(r["key"])
        groups[(topic, part, key, bytes(r["value"]))].append((off, fields[0]))
    want = {(g[0], g[1], min(v)[0]): (min(v)[1], len(v)) for g, v in groups.items()}
    got = {(r.topic, r.partition, r.offset): (r.email, r.n_copies)
           for r in message_reports.dedupe_resent_messages(spark, FOLDER).collect()}
    assert got == want
    assert any(n > 1 for _, n in got.values())


def test_activity_per_email_matches_brute_force(spark, plain):
    _, decoded = plain
    per = collections.defaultdict(list)
    for _, (_, fields, r) in valid(decoded).items():
        per[fields[0]].append((fields, r["timestamp"]))
    got = {r.email: r for r in message_reports.activity_per_email(spark, FOLDER).collect()}
    assert set(got) == set(per)
    for email, items in per.items():
        g = got[email]
        sessions = [f[2] for f, _ in items if not math.isnan(f[2])]
        assert g.n_messages == len(items)
        assert g.n_addresses == len({f[1] for f, _ in items})
        assert g.max_membership == max(f[5] for f, _ in items)
        assert g.first_seen == min(t for _, t in items).replace(tzinfo=None)
        if sessions:
            assert g.mean_session_length == pytest.approx(sum(sessions) / len(sessions), rel=1e-12)
        else:
            assert g.mean_session_length is None


def test_latest_activity_matches_brute_force(spark, plain):
    _, decoded = plain
    best = {}
    for (topic, part, off), (_, fields, r) in valid(decoded).items():
        rank = (r["timestamp"], off, part, topic)
        if fields[0] not in best or rank > best[fields[0]][0]:
            best[fields[0]] = (rank, fields)
    got = {r.email: r for r in message_reports.latest_activity(spark, FOLDER).collect()}
    assert set(got) == set(best)
    for email, (rank, fields) in best.items():
        g = got[email]
        assert g.last_seen == rank[0].replace(tzinfo=None)
        assert (g.address, g.length_of_membership) == (fields[1], fields[5])


def test_approximate_reports_stay_within_bounds(spark, plain):
    _, decoded = plain
    rows = valid(decoded)
    per_day = collections.defaultdict(set)
    for (topic, _, _), (_, fields, r) in rows.items():
        per_day[(topic, r["timestamp"].date())].add(fields[0])
    for r in message_reports.approx_distinct_emails_per_day(spark, FOLDER).collect():
        exact = len(per_day[(r.topic, r.day)])
        assert abs(r.approx_emails - exact) <= max(0.05 * exact, 2)

    n = len(rows)
    counts = collections.Counter(f[0] for _, f, _ in rows.values())
    heavy = {r.email: r.approx_count for r in message_reports.approx_heavy_senders(spark, FOLDER).collect()}
    for email, c in counts.items():
        if c >= 0.01 * n:
            assert email in heavy
        if c < 0.009 * n:
            assert email not in heavy
    for email, approx in heavy.items():
        assert abs(approx - counts[email]) <= 0.001 * n

    by_address = collections.defaultdict(list)
    for _, f, _ in rows.values():
        if not math.isnan(f[2]):
            by_address[f[1]].append(f[2])
    for r in message_reports.approx_session_quantiles(spark, FOLDER).collect():
        values = by_address[r.address]
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert got in values
            below = sum(v < got for v in values)
            at_or_below = sum(v <= got for v in values)
            assert below <= q * len(values) + 0.01 * len(values)
            assert at_or_below >= q * len(values) - 0.01 * len(values)


def test_scored_and_unscorable_messages_split_the_archive(spark):
    model = load_model(read_table(spark, FOLDER, "saved_models"), 1002)
    archived = M.archive_rows(message_reports.envelopes(spark, FOLDER))
    scored, rejected = model.score(archived)
    a = {tuple(r) for r in scored.select("topic", "partition", "offset").collect()}
    b = {tuple(r) for r in rejected.select("topic", "partition", "offset").collect()}
    keys = {tuple(r) for r in archived.select("topic", "partition", "offset").collect()}
    assert a.isdisjoint(b) and a | b == keys


def test_resume_leaves_out_exactly_the_committed_offsets(spark, plain):
    _, decoded = plain
    commits = pq.read_table(f"{FOLDER}/ingest_commits.parquet").to_pylist()
    ranges = collections.defaultdict(list)
    for c in commits:
        ranges[(c["topic"], c["partition"])].append((c["start_offset"], c["end_offset"]))
    want = {k for k in valid(decoded)
            if not any(s <= k[2] < e for s, e in ranges[(k[0], k[1])])}
    got = {(r.topic, r.partition, r.offset)
           for r in message_reports.resume_ingest_batch(spark, FOLDER).collect()}
    assert got == want


def test_top_spenders_are_the_best_scored_latest_rows(spark):
    top = message_reports.top_predicted_spenders(spark, FOLDER).collect()
    model = load_model(read_table(spark, FOLDER, "saved_models"), 1002)
    scored, _ = model.score(message_reports.latest_activity(spark, FOLDER))
    every = sorted(((-r.prediction, r.email.encode()) for r in scored.collect()))[:100]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert [(-r.prediction, r.email.encode()) for r in top] == every


def test_published_messages_decode_to_the_complete_records(spark):
    published = message_reports.publish_activity(spark, FOLDER)
    decoded = M.decode_messages(published)
    records = read_table(spark, FOLDER, "activity_records").dropna(
        subset=["email", "address", "avg_session_length", "time_on_app", "time_on_website",
                "length_of_membership"])
    cols = ["email", "address", "avg_session_length", "time_on_app", "time_on_website",
            "length_of_membership"]

    def norm(rows):
        return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                      for r in rows)

    assert published.where(F.col("key").isNotNull()).count() == 0
    assert norm(decoded.collect()) == norm(records.select(*cols).collect())


def test_csv_messages_decode_to_the_loaded_rows(spark):
    messages = export_reports.csv_to_messages(spark, FOLDER)
    decoded = M.decode_messages(messages, keep=("file_name", "line_no"))
    loaded = export_reports.load_activity_csv(spark, FOLDER).drop("yearly_amount_spent")
    assert sorted(decoded.collect()) == sorted(loaded.select(*decoded.columns).collect())


def test_profile_merge_is_idempotent(spark):
    merged = message_reports.upsert_customer_profiles(spark, FOLDER)
    updates = message_reports.latest_activity(spark, FOLDER)
    again = message_reports.merge_profiles(merged.drop("updated_at", "source"), updates)
    def norm(rows):
        return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                      for r in rows)

    assert norm(again.select(*merged.columns).collect()) == norm(merged.collect())


def test_parity_model_predicts_its_label(spark):
    rows = record_reports.train_reference_parity(spark, FOLDER).collect()
    assert rows and all(abs(r.label - r.prediction) <= 1e-6 * max(1.0, abs(r.label)) for r in rows)


def test_no_heavy_sender_gives_no_rows(spark):
    # Made-up senders with one message each.
    senders = spark.range(5000).selectExpr("concat('user', id, '@example.com') AS email")
    assert M.approx_heavy_senders(senders.coalesce(2)).count() == 0
    assert M.approx_heavy_senders(senders.limit(0)).count() == 0
