"""Bounded samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARES = 256


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of an id as text, modulo ``divisor``: a fixed way to hold rows out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def sampled_labels(labelled: DataFrame, label: str, per_label: int,
                   labels: list | None = None) -> DataFrame:
    """(doc_id, label) of ``per_label`` rows at most for each label, picked by a hash of doc_id.

    Rows without a label are left out, and so are those of other labels than ``labels``, if given. One
    scan serves all labels. Rows are first picked within ``SHARES`` of the table, so that no task gets
    all rows of a frequent label.
    """
    known = F.col(label).isNotNull() if labels is None else F.col(label).isin(labels)
    picked = labelled.where(known).select("doc_id", label) \
        .withColumn("share", F.spark_partition_id() % SHARES)
    for group in ([label, "share"], [label]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id"))
        picked = picked.withColumn("place", place).where(F.col("place") <= per_label).drop("place")
    return picked.drop("share")


def texts_of(documents: DataFrame, picked: DataFrame, label: str) -> list[tuple[str, object]]:
    """Texts and labels of the picked ids, in a fixed order. The ids are few enough to broadcast."""
    rows = documents.select("doc_id", "text").where("text is not null") \
        .join(F.broadcast(picked), "doc_id").collect()
    return [(x["text"], x[label]) for x in sorted(rows, key=lambda x: (x["doc_id"], x["text"]))]
