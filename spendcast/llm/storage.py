"""Writing a result to the cluster's shared folder and reading it back, to cut its lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from spendcast.session import shared_root


def new_folder(df: DataFrame, name: str) -> str:
    """A path of its own under the shared folder, for one run; Spark creates it on writing."""
    return f"{shared_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, stored as Parquet in a new shared folder and read from there."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
