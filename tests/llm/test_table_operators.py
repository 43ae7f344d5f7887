"""Sharding, archiving, URL rules, code search and mixing on small made-up tables."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from spendcast.llm.hamming_search import SegmentIndex, nearest_codes, sign_code
from spendcast.llm.kd_shards import kd_shards
from spendcast.llm.source_mixing import fair_order, mix_sources
from spendcast.llm.url_filter import fit_url_model, host_of, matching_rule, path_of
from spendcast.llm.warc_archive import header_field, read_archive, record_bytes, write_archive

DOCUMENTS = "doc_id long, text string, source string, slot int, shard string"


def test_shards_have_near_equal_bytes_and_keep_copies_together(spark):
    pick = random.Random(3)
    texts = ["é" * pick.randrange(300) for _ in range(400)] + ["same text"] * 8 + [None, ""]
    rows = [(k, text, "s", 0, "x") for k, text in enumerate(texts)]
    found = kd_shards(spark.createDataFrame(rows, DOCUMENTS), shards=5).collect()
    sizes = Counter()
    for x in found:
        assert x.size == len((texts[x.doc_id] or "").encode()) + 1
        sizes[x.shard] += x.size
    assert sorted(sizes) == list(range(5))
    assert max(sizes.values()) < 1.1 * sum(sizes.values()) / 5
    assert len({x.shard for x in found if texts[x.doc_id] == "same text"}) == 1
    for shard in sizes:
        assert sorted(x.slot for x in found if x.shard == shard) == list(range(
            sum(x.shard == shard for x in found)))
    same = spark.createDataFrame([(k, "copy", "s", 0, "x") for k in range(400)], DOCUMENTS)
    spread = Counter(x.shard for x in kd_shards(same, shards=4).collect())
    assert len(spread) == 4 and max(spread.values()) < 1.1 * 100
    assert kd_shards(same.limit(0), shards=4).count() == 0


def test_copies_that_fit_into_a_shard_stay_together(spark):
    texts = [f"{k} " + "x" * (k % 90) for k in range(600)] + ["copy " * 30] * 25 + ["other " * 40] * 9
    rows = [(k, text, "s", 0, "x") for k, text in enumerate(texts)]
    found = kd_shards(spark.createDataFrame(rows, DOCUMENTS), shards=8).collect()
    sizes, places = Counter(), {}
    for x in found:
        sizes[x.shard] += x.size
        places.setdefault(texts[x.doc_id], set()).add(x.shard)
    assert len(found) == len(texts) and all(len(x) == 1 for x in places.values())
    assert max(sizes.values()) < 1.1 * sum(sizes.values()) / 8 and len(sizes) == 8


def test_thousands_of_shards(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "repeat('x', cast(id % 150 as int)) || id as text")
    found = kd_shards(rows, target_bytes=1400).groupBy("shard").agg(F.sum("size").alias("n")).collect()
    assert len(found) > 1000 and max(x.n for x in found) < 2 * 1400


def test_archive_restores_every_page(spark, tmp_dir):
    html = ["x" * 1200, "x" * 1200, "é" * 500, "é" * 500, "tiny", "tiny", None, "", "x" * 1200]
    rows = [(k, None if k == 4 else f"http://a.example/{k}\r\nWARC-Type: x", text)
            for k, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archive(pages, f"{tmp_dir}/archive")
    found = {x.page_id: x for x in read_archive(spark, f"{tmp_dir}/archive").select(
        "*", header_field("WARC-Type").alias("kind"), header_field("WARC-Refers-To").alias("refers"),
        record_bytes().alias("record")).collect()}
    assert len(found) == len(html)
    for k, text in enumerate(html):
        payload = (text or "").encode()
        assert bytes(found[k].payload) == payload
        assert found[k].payload_sha1 == hashlib.sha1(payload).hexdigest()
    assert {k: x.refers for k, x in found.items() if x.kind == "revisit"} == {
        0: "<urn:page:8>", 1: "<urn:page:8>", 2: "<urn:page:3>"}
    assert bytes(found[8].record).endswith(b"\r\n\r\n" + b"x" * 1200 + b"\r\n\r\n")
    assert spark.read.parquet(f"{tmp_dir}/archive/payloads").count() == 4


def test_url_rules_and_model(spark):
    rules = ["net/", "example.net/en/", "org/fr/"]
    cases = {"http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/"),
             "https://example.net/de/": ("example.net", "/de/", "net/"),
             "https://b.org/fr": ("b.org", "/fr", None), "ftp://net": ("net", "", None),
             "http://subnet/": ("subnet", "/", None), "no scheme": ("", "", None),
             "x://h?a://b/c": ("h", "", None), None: ("", "", None)}
    urls = spark.createDataFrame([(x,) for x in cases], "url string")
    found = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url"))
                        .alias("path")).withColumn("rule", matching_rule(
                            F.col("host"), F.col("path"), rules))
    assert {x.url: (x.host, x.path, x.rule) for x in found.collect()} == cases
    labelled = spark.range(400).select(
        F.when(F.col("id") % 2 == 0, F.concat(F.lit("http://win-big-now.example/"), "id"))
        .otherwise(F.concat(F.lit("http://news.example/a/b/"), "id")).alias("url"),
        (F.col("id") % 2 == 0).alias("blocked"), "id")
    model = fit_url_model(labelled.where("id < 200").drop("id"), trees=3, depth=2)
    judged = model.blocks(labelled.where("id >= 200").withColumnRenamed("blocked", "truth"))
    assert judged.where("truth <> blocked").count() == 0
    assert model.blocks(urls).count() == len(cases)
    assert not fit_url_model(labelled.limit(0)).blocks(urls).first().blocked


def test_nearest_codes_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 64))
    vectors[100:130] = vectors[0]  # one code held by many
    rows = [(k, x.tolist()) for k, x in enumerate(vectors)] + [(900, None), (901, [])]
    codes = spark.createDataFrame(rows, "vec_id long, embedding array<double>") \
        .select("vec_id", sign_code(F.col("embedding")).alias("code"))
    bits = vectors > 0
    found = nearest_codes(codes, codes.where("vec_id % 20 = 0"), k=7, block_queries=4).collect()
    for query in range(0, 300, 20):
        distance = (bits != bits[query]).sum(axis=1)
        expected = np.lexsort((np.arange(300), distance))[:7]
        own = sorted((x.rank, x.vec_id, x.distance) for x in found if x.query_id == query)
        assert own == [(k + 1, x, distance[x]) for k, x in enumerate(expected)]
    few = nearest_codes(codes.where("vec_id < 3"), codes.where("vec_id = 5"), k=7)
    assert few.count() == 3
    assert nearest_codes(codes.limit(0), codes, k=7).count() == 0


def test_nearest_codes_use_all_values_of_wide_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 150))
    vectors[:, :64] = 1  # alike in the first word
    codes = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)],
                                  "vec_id long, embedding array<double>") \
        .select("vec_id", sign_code(F.col("embedding")).alias("code"))
    found = nearest_codes(codes, codes.where("vec_id % 40 = 0"), k=5).collect()
    for query in range(0, 200, 40):
        distance = ((vectors > 0) != (vectors[query] > 0)).sum(axis=1)
        expected = np.lexsort((np.arange(200), distance))[:5]
        assert sorted((x.rank, x.vec_id, x.distance) for x in found if x.query_id == query) == [
            (k + 1, x, distance[x]) for k, x in enumerate(expected)]


def test_fair_order_is_always_within_one_block():
    weights = {"a": 7, "b": 3, "c": 3, "d": 1, "e": 11}
    slots, total = fair_order(weights), sum(weights.values())
    assert sorted(np.concatenate(list(slots.values()))) == list(range(total))
    for name, weight in weights.items():
        for end in range(1, total + 1):
            assert abs((slots[name] < end).sum() - weight * end / total) < 1


def test_mix_places_every_row_and_holds_the_weights(spark):
    rows = [(k, "t", ["a", "b", None, "=b"][min(k % 7, 3)], 0, "x") for k in range(700)]
    documents = spark.createDataFrame(rows + rows[:3], DOCUMENTS)
    weights = {"a": 2, "b": 1, None: 1}
    found = sorted(mix_sources(documents, weights, block_rows=4).collect(),
                   key=lambda x: x.position)
    assert [x.position for x in found] == list(range(703))
    assert sorted(x.doc_id for x in found) == sorted([*range(700), 0, 1, 2])
    for end in range(5, 41, 5):  # all four sources still have rows
        head = Counter(x.source for x in found if x.slot < end)
        assert all(abs(head[name] / 4 - end * w / 5) < 1 for name, w in {**weights, "=b": 1}.items())
    assert mix_sources(documents.limit(0)).count() == 0


def test_search_of_many_codes_needs_little_memory():
    pick = np.random.default_rng(3)
    codes = np.unique(pick.integers(0, 1 << 63, 40_000)).view(np.uint64)[:, None]
    queries = codes[::100]
    index = SegmentIndex(codes, np.arange(len(codes)))
    tracemalloc.start()
    query, _, distance = index.nearest(queries, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    every = np.bitwise_count(queries ^ codes[:, 0])
    for number in range(len(queries)):
        assert sorted(distance[query == number]) == sorted(every[number])[:5]
    assert peak < 100 << 20
