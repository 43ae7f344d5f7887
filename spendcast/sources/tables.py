"""Reading the stored tables the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendcast.schema import (
    ACTIVITY_RECORDS_SCHEMA,
    COMMITS_SCHEMA,
    CSV_SCHEMA,
    ENVELOPE_SCHEMA,
    EXPORT_LINES_SCHEMA,
    SAVED_MODELS_SCHEMA,
)

DECLARED = {
    "activity_records": ACTIVITY_RECORDS_SCHEMA,
    "activity_export_lines": EXPORT_LINES_SCHEMA,
    "web_messages": ENVELOPE_SCHEMA,
    "ingest_commits": COMMITS_SCHEMA,
    "saved_models": SAVED_MODELS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table ``name`` in ``folder``, with its declared schema when one is known.

    A declared schema skips schema inference; only the columns a query uses are read, and
    filters on them reach the Parquet scan.
    """
    schema = schema or DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


CORRUPT_COLUMN = "_corrupt_record"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = CSV_SCHEMA,
             header: bool = True, quarantine: bool = False) -> DataFrame:
    """CSV files with a header, typed by a declared schema (or inferred when ``schema`` is None).

    Fields are trimmed and parsed with ANSI rules. By default a line that does not fit the schema
    fails the read; with ``quarantine`` such lines are kept, with null fields and the raw text in
    ``_corrupt_record``, so they can be split off instead. For line-level rules and positions see
    ``spendcast.sources.csv_export``.
    """
    reader = (spark.read.option("header", header)
              .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True))
    if schema is None:
        reader = reader.option("inferSchema", True)
    elif quarantine:
        schema = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
        reader = reader.schema(schema).option("mode", "PERMISSIVE") \
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN) \
            .option("columnPruning", False)  # else a query that uses few columns misses bad lines
    else:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return reader.csv(path)
