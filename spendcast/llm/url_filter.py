"""Allowing or blocking URLs: listed rules first, gradient-boosted trees for all others."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_length", "host_length", "host_labels", "host_hyphens", "depth", "digits",
            "parameters", "entropy", "suffix_share"]
# A host ending gets a statistic of its own from so many labelled URLs on.
SUFFIX_ROWS = 20


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next /, ? or #, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER),
                      F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (host, then path) that fits the host or a host above it and the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _suffix() -> Column:
    return F.regexp_extract(host_of(F.col("url")), r"([^.]*\.)?[^.]*$", 0)


def _with_features(urls: DataFrame, shares: dict[str, float], usual: float) -> DataFrame:
    """Add the lexical features of ``url``; a null URL counts as empty."""
    url, host = F.coalesce("url", F.lit("")), host_of(F.col("url"))
    size = F.greatest(F.char_length(url), F.lit(1))
    share = F.lit(usual)
    if shares:
        pairs = [F.lit(x) for pair in sorted(shares.items()) for x in pair]
        share = F.coalesce(F.try_element_at(F.create_map(*pairs), _suffix()), share)
    # Shannon entropy of the characters, in bits.
    parts = F.transform(F.array_distinct(F.split(url, "")), lambda x: (
        size - F.char_length(F.replace(url, x, F.lit("")))) / size)
    entropy = F.aggregate(parts, F.lit(0.0), lambda total, p: total - F.when(
        p > 0, p * F.log2(p)).otherwise(0.0))
    return urls.withColumns({
        "url_length": F.char_length(url).cast("double"),
        "host_length": F.char_length(host).cast("double"),
        "host_labels": F.size(F.split(host, r"\.")).cast("double"),
        "host_hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        "depth": F.regexp_count(path_of(F.col("url")), F.lit("/[^/]")).cast("double"),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / size,
        "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]*=")).cast("double"),
        "entropy": entropy,
        "suffix_share": share,
    })


class UrlModel:
    """Boosted trees over lexical features, with the share of blocked URLs per host ending."""

    def __init__(self, trees: GBTClassificationModel | None, shares: dict[str, float],
                 usual: float) -> None:
        self.trees, self.shares, self.usual = trees, shares, usual

    def blocks(self, urls: DataFrame) -> DataFrame:
        """Add ``blocked`` (boolean) to the rows; all other columns are kept."""
        if self.trees is None:
            return urls.withColumn("blocked", F.lit(self.usual >= 0.5))
        kept = urls.select(F.struct(*urls.columns).alias("row"), "url")
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features") \
            .transform(_with_features(kept, self.shares, self.usual)).select("row", "features")
        return self.trees.transform(vectors).select("row.*", (F.col("prediction") > 0.5)
                                                    .alias("blocked"))


def fit_url_model(labelled: DataFrame, rows: int = 20_000, trees: int = 10,
                  depth: int = 4) -> UrlModel:
    """Learn from URLs with ``blocked`` (boolean), from at most ``rows`` picked by a hash.

    Rows with a null in either column are ignored. Where only one answer occurs, or none, the model
    gives it to all URLs, or blocks nothing.
    """
    sample = labelled.where("url is not null and blocked is not null").select("url", "blocked") \
        .orderBy(F.xxhash64("url"), "url").limit(rows).coalesce(1).persist()
    try:
        counts = {x["suffix"]: (x["rows"], x["bad"]) for x in sample.groupBy(_suffix()
                  .alias("suffix")).agg(F.count("*").alias("rows"),
                                        F.count_if("blocked").alias("bad")).collect()}
        total, bad = (sum(x[k] for x in counts.values()) for k in (0, 1))
        usual = bad / total if total else 0.0
        if bad in (0, total):
            return UrlModel(None, {}, usual)
        shares = {suffix: (bad + SUFFIX_ROWS * usual) / (rows + SUFFIX_ROWS)
                  for suffix, (rows, bad) in counts.items() if rows >= SUFFIX_ROWS}
        features = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            _with_features(sample, shares, usual)).select(
                "features", F.col("blocked").cast("double").alias("label"))
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(features)
        return UrlModel(model, shares, usual)
    finally:
        sample.unpersist()
