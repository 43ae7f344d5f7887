"""Ordered scans within a key that stay balanced when one key holds most of the rows.

A window partitioned only by the key (a topic partition, say) sends all of that key's rows to
one task. Here rows are also cut into buckets of a column that grows with the order (an offset),
so a window task holds at most one bucket; what came before a bucket is carried in by a small
per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def offset_bucket(position: Column, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Bucket number of a non-negative position such as a message offset."""
    return F.floor(position / F.lit(width)).cast("long")


def greatest_before(df: DataFrame, keys: list[str], order: list[Column], value: Column,
                    bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``keys`` strictly earlier in ``order``.

    ``order`` must be unique within the keys and ``bucket`` must never decrease along it. Use a
    struct as ``value`` to carry a whole row: the greatest earlier struct in order is the
    previous row. Nulls are ignored; the first row of a key gets null.

    Work per task is bounded by the bucket width: one window over (keys, bucket), one
    aggregate to a row per bucket, a running max over those few rows per key, and a join back.
    """
    with_bucket = df.withColumn("__bucket", bucket)
    inside = Window.partitionBy(*keys, "__bucket").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = with_bucket.withColumn("__inside", F.max(value).over(inside))
    per_bucket = with_bucket.groupBy(*keys, "__bucket").agg(F.max(value).alias("__bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("__earlier", F.max("__bucket_max").over(earlier)) \
        .drop("__bucket_max")
    joined = rows.join(carried, on=[*keys, "__bucket"], how="left")
    return joined.withColumn(out, F.greatest("__inside", "__earlier")) \
        .drop("__bucket", "__inside", "__earlier")
