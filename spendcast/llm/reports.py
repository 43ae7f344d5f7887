"""Jobs over the tables of a text corpus, one function of (spark, folder) each.

``documents`` has doc_id, text, lang and source; ``labels`` has quality by doc_id; ``benchmark`` has
item_id and text; ``pages`` has page_id, url and html; ``embeddings`` has vec_id and embedding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.class_language_model import class_model_scores, fit_class_model
from spendcast.llm.compression_quality import fit_compression_model, quality_score
from spendcast.llm.decontamination import find_benchmark_passages
from spendcast.llm.hamming_search import nearest_codes, sign_code
from spendcast.llm.kd_shards import kd_shards
from spendcast.llm.language_id import fit_language_network, identified_language
from spendcast.llm.ngram_join import ngram_components
from spendcast.llm.periodic_runs import periodic_runs
from spendcast.llm.sampling import id_remainder
from spendcast.llm.secret_scan import secrets_in
from spendcast.llm.source_mixing import mix_sources
from spendcast.llm.storage import new_folder
from spendcast.llm.url_filter import fit_url_model, host_of, matching_rule, path_of
from spendcast.llm.warc_archive import header_field, read_archive, write_archive
from spendcast.sources.tables import read_table

SHARDS = 16
GOOD = 0.3  # least quality score of a text that is kept
HOST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
              "org/fr/": "allow"}
# Words in a host name that mark advertising, spam and adult pages, as labels for the URL model.
SPAM_HOST_WORDS = ["ads", "adult", "bets", "casino", "pills", "poker", "porn", "sex", "spam", "xxx"]
# Words that both spam and honest shops use. Hosts with no clearer word teach the model nothing.
UNSURE_HOST_WORDS = ["bonus", "cheap", "click", "deals", "free", "promo", "track", "win"]


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of 0.75 or more."""
    return ngram_components(read_table(spark, folder, "documents"), length=5, percent=75)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards of near equal bytes, alike in size and script."""
    shards = kd_shards(read_table(spark, folder, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive that stores equal payloads once, and list its restored
    records."""
    pages = read_table(spark, folder, "pages")
    archive = new_folder(pages, "archive")
    write_archive(pages, archive)
    refers_to = F.regexp_extract(header_field("WARC-Refers-To"), "^<urn:page:(-?[0-9]+)>$", 1)
    return read_archive(spark, archive).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), refers_to.cast("long").alias("refers_to"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document with a model learned from four fifths of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    score = quality_score(F.col("text"), fit_compression_model(documents, labels))
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find passwords, access keys, long hexadecimal values and checked tokens in all documents."""
    found = read_table(spark, folder, "documents") \
        .select("doc_id", secrets_in(F.col("text")).alias("secrets"))
    secrets = F.col("secrets")
    kinds = F.transform(secrets, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long")
              .alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base = F.filter(secrets, lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *counts,
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(secrets).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that lie in passages of ten words shared with the benchmark."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"),
                                    read_table(spark, folder, "benchmark"), window=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    items = F.array_join("items", ",").cast("binary")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document with a network learned from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    found = identified_language(F.col("text"), fit_language_network(documents.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")) \
        .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def _has_word(host: Column, words: list[str]) -> Column:
    return host.rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by host rules, and by a learned model where no rule fits.

    The model learns from the pages themselves: hosts with a known spam word are the bad examples,
    and those without a doubtful word the good ones.
    """
    url = F.col("url")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    unsure = (host_of(url) == "") | _has_word(host_of(url), UNSURE_HOST_WORDS)
    spam = F.when(_has_word(host_of(url), SPAM_HOST_WORDS), True).when(~unsure, False)
    model = fit_url_model(pages.select("url", spam.alias("blocked")))
    hosts = model.blocks(pages).withColumns({"host": host_of(url), "path": path_of(url)}) \
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(HOST_RULES)))
    verdict = F.when(F.col("blocked"), "block").otherwise("allow")
    for rule, decided in HOST_RULES.items():
        verdict = F.when(F.col("rule") == rule, decided).otherwise(verdict)
    return hosts.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, its ten nearest by the Hamming distance of their signs."""
    codes = read_table(spark, folder, "embeddings") \
        .select("vec_id", sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where("vec_id % 50 = 0"), k=10)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Order all documents so that every stretch has its sources in the wanted proportions."""
    return mix_sources(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a class-based language model learned from six sevenths of them."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    model = fit_class_model(documents.where(~held_out))
    return class_model_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")


def repeated_phrases(documents: DataFrame) -> DataFrame:
    """For every document (doc_id, text), its longest stretch that repeats a phrase four times or
    more, and digests of all such stretches and of the text without the repeats.

    Of stretches equally long the first comes first, then the one with the shortest phrase. Null and
    empty texts have none, and digests of nothing. Repeated rows are kept.
    """
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")) \
        .select("doc_id", "found.runs", "found.collapsed")
    longest = F.array_max(F.transform("runs", lambda x: F.struct(
        x["length"].alias("length"), (-x["start"]).alias("start"), (-x["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda x: F.concat(
        x["start"].cast("string"), F.lit(","), x["length"].cast("string"), F.lit(","),
        x["period"].cast("string"), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")) \
        .select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length",
                (-F.col("longest.period")).alias("period"),
                F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"),
                "runs_sha256", "collapsed_sha256")
