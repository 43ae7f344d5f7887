"""Gapless numbers for the rows of each group, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts that the rows of one group are numbered in.
PARTS = 1024


def numbered(rows: DataFrame, group: str, order: list[Column], out: str,
             parts: int = PARTS) -> DataFrame:
    """Add ``out``: 0, 1, 2 and so on within each value of ``group`` (never null).

    Rows are spread over ``parts`` by a hash of ``order``, numbered in that order within a part,
    and moved up by the rows of the parts before. Rows equal in ``order`` get any of their numbers.
    """
    return _numbered(rows.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts))), group,
                     order, out)


def numbered_by_position(rows: DataFrame, group: str, position: str, out: str,
                         parts: int = PARTS) -> DataFrame:
    """Add ``out``: 0, 1, 2 and so on within each value of ``group`` (never null), by ``position``.

    ``position`` numbers all rows from 0 without gaps. Its ranges are the parts, so numbers rise with
    it through the whole group. ``rows`` is read several times and has to be the same each time.
    """
    part = F.floor(F.col(position) * F.lit(parts / max(rows.count(), 1)))
    return _numbered(rows.withColumn("__part", part), group, [F.col(position)], out)


def _numbered(spread: DataFrame, group: str, order: list[Column], out: str) -> DataFrame:
    """Number the rows of each ``__part`` in order, and move them up by the parts before."""
    counts = spread.groupBy(group, "__part").agg(F.count("*").alias("__count"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    moved = counts.select(group, "__part",
                          F.coalesce(F.sum("__count").over(before), F.lit(0)).alias("__before"))
    inside = F.row_number().over(Window.partitionBy(group, "__part").orderBy(*order))
    return spread.withColumn("__inside", inside).join(moved, [group, "__part"]) \
        .withColumn(out, F.col("__before") + F.col("__inside") - 1) \
        .drop("__part", "__inside", "__before")
