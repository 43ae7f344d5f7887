import random

from pyspark.sql import functions as F

from spendcast.operators.offsets import audit_commits, covered_ranges, uncommitted
from spendcast.operators.ordered import greatest_before, offset_bucket


def test_greatest_before_matches_brute_force_across_buckets(spark):
    rng = random.Random(11)
    rows = []
    for part, n in ((0, 400), (1, 30), (2, 1)):  # partition 0 is the hot one
        offsets = rng.sample(range(10_000), n)
        rows += [(part, o, rng.randint(0, 1000) if rng.random() > 0.1 else None) for o in offsets]
    df = spark.createDataFrame(rows, "p int, o long, v int")
    got = greatest_before(df, ["p"], [F.col("o")], F.col("v"), offset_bucket(F.col("o"), 16), "g")
    result = {(r.p, r.o): r.g for r in got.collect()}
    for p, o, _ in rows:
        earlier = [v for q, x, v in rows if q == p and x < o and v is not None]
        assert result[(p, o)] == (max(earlier) if earlier else None)


def commit_rows(rng, n):
    rows, batch = [], 0
    for part in (0, 1):
        start = 1000 * part
        for _ in range(n):
            kind = rng.random()
            length = rng.randint(1, 40)
            if kind < 0.1:
                s = start - rng.randint(1, 30)      # overlaps the previous entry
            elif kind < 0.2:
                s = start + rng.randint(1, 30)      # leaves a gap
            else:
                s = start
            e = s + length if rng.random() > 0.05 else s  # sometimes empty
            rows.append((batch, "t", part, s, e))
            batch += 1
            start = max(start, e)
    return rows


def test_audit_matches_brute_force(spark):
    rng = random.Random(5)
    rows = commit_rows(rng, 60)
    rows_with_copies = rows + rows[:7]
    df = spark.createDataFrame(
        [r + (None,) for r in rows_with_copies],
        "batch_id long, topic string, partition int, start_offset long, end_offset long, "
        "committed_at timestamp")
    got = {(r.batch_id, r.kind): (r.expected_offset, r.found_offset)
           for r in audit_commits(df, bucket_width=8).collect()}
    want = {}
    for part in (0, 1):
        entries = sorted([r for r in rows if r[2] == part], key=lambda r: (r[3], r[4], r[0]))
        prev = None
        for b, _, _, s, e in entries:
            if e <= s:
                want[(b, "empty_range")] = (s, e)
            if prev is not None and s < prev:
                want[(b, "overlap")] = (prev, s)
            if prev is not None and s > prev:
                want[(b, "gap")] = (prev, s)
            prev = e
    assert got == want


def test_uncommitted_matches_brute_force(spark):
    rng = random.Random(9)
    rows = commit_rows(rng, 40)
    commits = spark.createDataFrame(
        [r + (None,) for r in rows],
        "batch_id long, topic string, partition int, start_offset long, end_offset long, "
        "committed_at timestamp")
    msgs = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(0, 3000)],
                                 "topic string, partition int, offset long")
    ranges = covered_ranges(commits, bucket_width=8)
    spans = sorted((r.partition, r.start_offset, r.end_offset) for r in ranges.collect())
    for (p1, s1, e1), (p2, s2, e2) in zip(spans, spans[1:]):
        assert p1 != p2 or e1 < s2          # merged ranges are disjoint and not touching
    left = {(r.partition, r.offset) for r in uncommitted(msgs, ranges, bucket_width=8).collect()}
    for p in (0, 1):
        for o in range(0, 3000):
            done = any(q == p and s <= o < e for _, _, q, s, e in rows)
            assert ((p, o) in left) == (not done)


def test_starting_offsets_follow_the_committed_head(spark):
    from spendcast.operators.offsets import restart_plan, starting_offsets

    # Made-up commit log: partition 0 committed [100, 150) and [150, 170), partition 1 only a
    # later range that does not start at its first offset, partition 2 nothing.
    commits = spark.createDataFrame(
        [(1, "t", 0, 100, 150, None), (2, "t", 0, 150, 170, None), (3, "t", 1, 60, 80, None)],
        "batch_id long, topic string, partition int, start_offset long, end_offset long, "
        "committed_at timestamp")
    log = spark.createDataFrame([("t", 0, 100), ("t", 0, 170), ("t", 0, 199), ("t", 1, 50),
                                 ("t", 1, 60), ("t", 1, 60), ("t", 2, 7)],
                                "topic string, partition int, offset long")
    plan = restart_plan(log, commits)
    assert sorted(map(tuple, plan.collect())) == [
        ("t", 0, 170, 1, 0, 2), ("t", 1, 50, 0, 1, 1), ("t", 2, 7, 0, 0, 1)]
    assert starting_offsets(plan) == {"t": {0: 170, 1: 50, 2: 7}}


def test_received_ranges_merge_and_count_repeats(spark):
    import random

    from spendcast.operators.offsets import received_ranges, unreceived

    draw = random.Random(8)
    schema = "topic string, partition int, start_offset long, end_offset long, n_rows long"
    ranges, seen = spark.createDataFrame([], schema), []
    for _ in range(4):
        rows = [("t", draw.randrange(2), draw.randrange(60)) for _ in range(25)]
        batch = spark.createDataFrame(rows, "topic string, partition int, offset long")
        left = {tuple(x) for x in unreceived(batch, ranges).collect()}
        assert left == set(rows) - set(seen)
        seen += rows
        merged = received_ranges(batch, ranges, bucket_width=8).select(ranges.columns).collect()
        ranges = spark.createDataFrame(merged, schema)
        held = {(t, p, o) for t, p, start, end, _ in merged for o in range(start, end)}
        assert held == set(seen) and sum(x.n_rows for x in merged) == len(seen)
        assert all((t, p, end) not in held for t, p, _, end, _ in merged)


def test_messages_are_kept_between_short_and_long_received_ranges(spark):
    from spendcast.operators.offsets import unreceived

    spans = [(0, 1), (2, 66), (70, 135), (140, 204), (300, 70_000), (70_001, 70_002)]
    ranges = spark.createDataFrame([("t", 0, *x) for x in spans],
                                   "topic string, partition int, start_offset long, end_offset long")
    messages = spark.range(70_010).selectExpr("'t' as topic", "0 as partition", "id as offset")
    left = {x["offset"] for x in unreceived(messages, ranges).collect()}
    assert left == set(range(70_010)) - {x for start, end in spans for x in range(start, end)}
