"""Publishing tables to a topic as bare Avro messages, one message per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions.avro_binary import encode_columns
from spendcast.schema import RECORD_COLUMNS, RECORD_SCHEMA
from spendcast.sources.messages import Topic, write_messages


def conform(df: DataFrame, schema: T.StructType = RECORD_SCHEMA,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, then the declared columns in declared order and types, as one
    projection over the table."""
    return df.select(*keep, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def null_field_reason(columns=RECORD_COLUMNS) -> F.Column:
    """'null_<column>' for the first null message field, else null."""
    reason = F.lit(None).cast("string")
    for c in reversed(columns):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    return reason


def to_messages(df: DataFrame, provenance: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(messages, rejects): keyless ``key``/``value`` rows for rows with all six fields, and the
    rows with a null field, with ``reason``. ``provenance`` columns travel with both."""
    tagged = conform(df, RECORD_SCHEMA, keep=provenance).withColumn("reason", null_field_reason())
    messages = tagged.where(F.col("reason").isNull()).select(
        *provenance, F.lit(None).cast("binary").alias("key"), encode_columns().alias("value"))
    rejects = tagged.where(F.col("reason").isNotNull())
    return messages, rejects


def publish_records(df: DataFrame, topic: Topic, rejects_path: str | None = None) -> None:
    """Conform, encode and write every complete row of ``df`` to ``topic``.

    The write is distributed: each task encodes and sends its own rows. Rows with a null field
    go to ``rejects_path`` when given. Write failures fail the job.
    """
    messages, rejects = to_messages(df)
    write_messages(messages, topic)
    if rejects_path:
        rejects.write.mode("append").parquet(rejects_path)
