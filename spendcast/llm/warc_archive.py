"""A web archive that keeps each payload once: WARC record headers here, payloads by digest there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEADERS, PAYLOADS = "headers", "payloads"
# Records with an equal payload of at least so many bytes refer to one of them.
REVISIT_BYTES = 1000


def _record_id(page_id: F.Column) -> F.Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, archived_at: str = "2026-01-01T00:00:00Z",
                  revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write a WARC record for each page (page_id, url, html) into two tables under ``folder``.

    ``headers`` has each record's exact header, ``payloads`` the UTF-8 bytes of each distinct html
    once, under their SHA-256. Of records with equal payloads of ``revisit_bytes`` or more, the one
    with the largest page_id is the response and the others are revisits of it; all other records
    are responses. Null html is an empty payload; a null url gives no target; line breaks in a url
    become spaces. Repeated pages give repeated records; an empty table gives an empty archive.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    records.select("digest", "payload").dropDuplicates(["digest"]) \
        .write.parquet(f"{folder}/{PAYLOADS}")

    narrow = records.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"),
                            F.octet_length("payload").alias("size"))
    latest = narrow.where(F.col("size") >= revisit_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("response_id"))
    typed = narrow.join(latest, "digest", "left") \
        .withColumn("revisit", F.coalesce(F.col("page_id") < F.col("response_id"), F.lit(False)))

    def line(name: str, value: F.Column) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(archived_at)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", " ")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/"
                                       "identical-payload-digest")),
            line("WARC-Refers-To", _record_id(F.col("response_id"))))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(F.col("revisit"), 0).otherwise(F.col("size"))
             .cast("string")),
        F.lit("\r\n"))
    typed.select("page_id", "digest", header.alias("header")).write.parquet(f"{folder}/{HEADERS}")


def header_field(name: str) -> F.Column:
    """The value of a field of ``header``, or null."""
    found = F.regexp_extract("header", f"\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's records, each with its full payload: page_id, header, payload, payload_sha1 and
    payload_bytes.

    Revisits get the payload of the record they refer to. Payloads are checked against their
    digest; one that was changed fails the read. Only the columns in use are moved.
    """
    headers = spark.read.schema("page_id long, digest string, header string") \
        .parquet(f"{folder}/{HEADERS}")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{folder}/{PAYLOADS}")
    wrong = F.raise_error(F.concat(F.lit("changed payload of digest "), F.col("digest")))
    checked = payloads.select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(wrong)
        .alias("digest"), "payload", F.sha1("payload").alias("payload_sha1"),
        F.octet_length("payload").cast("long").alias("payload_bytes"))
    return headers.join(checked, "digest").drop("digest")


def record_bytes() -> F.Column:
    """The bytes of a record of ``read_archive`` as they stand in a WARC file."""
    revisit = header_field("WARC-Type") == "revisit"
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    block = F.when(revisit, F.encode(F.lit(""), "UTF-8")).otherwise(F.col("payload"))
    return F.concat(F.encode("header", "UTF-8"), block, end)
