"""Parsing exported CSV lines into typed activity rows, with malformed lines set aside.

Exports are comma-separated with no quoting, so a line is split on every comma. Each line is
parsed independently with column expressions, which keeps the work a narrow projection over
however many files and lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.schema import CSV_COLUMNS, CSV_HEADER
from spendcast.session import new_work_dir

BOM = "\ufeff"
# A decimal number, optionally signed, with an optional exponent ("35.50", "3.5497e+01").
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_FIELDS = (2, 3, 4, 6)
INTEGER_FIELD = 5

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"


def clean_line(line: F.Column, line_no: F.Column) -> F.Column:
    """The line without one trailing carriage return and, on line 1, a leading byte-order mark."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when((line_no == 1) & no_cr.startswith(BOM),
                  no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (accepted, skipped or rejected), ``reason`` and the typed CSV columns.

    Empty lines and header lines are skipped. A line is accepted when it has exactly seven
    fields, the four decimal fields parse as numbers (scientific notation allowed) and the
    membership field as a 32-bit integer; text fields are kept as written after trimming.
    """
    text = clean_line(F.col("line"), F.col("line_no"))
    df = lines.withColumn("__text", text).withColumn("__fields", F.split("__text", ",", -1))
    field = [F.trim(F.get(F.col("__fields"), i)) for i in range(7)]
    n_fields = F.size("__fields")
    decimals_ok = F.lit(True)
    for i in DOUBLE_FIELDS:
        decimals_ok = decimals_ok & field[i].rlike(DECIMAL_PATTERN)
    member = field[INTEGER_FIELD]
    member_value = F.when(member.rlike(INTEGER_PATTERN), member.try_cast("int"))
    skipped = (F.col("__text") == "") | (F.col("__text") == CSV_HEADER)
    reason = (F.when(skipped, F.lit(None))
              .when(n_fields != 7, F.lit("field_count"))
              .when(~decimals_ok, F.lit("bad_number"))
              .when(member_value.isNull(), F.lit("bad_integer")))
    df = df.withColumn("reason", reason).withColumn(
        "status", F.when(skipped, F.lit(SKIPPED))
        .when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))
    accepted = F.col("status") == ACCEPTED
    typed = {}
    for i, name in enumerate(CSV_COLUMNS):
        if i in DOUBLE_FIELDS:
            value = field[i].try_cast("double")
        elif i == INTEGER_FIELD:
            value = member_value
        else:
            value = field[i]
        typed[name] = F.when(accepted, value)
    return df.withColumns(typed).drop("__text", "__fields")


def accepted_rows(lines: DataFrame) -> DataFrame:
    """file_name, line_no and the seven typed columns of every accepted line."""
    return parse_lines(lines).where(F.col("status") == ACCEPTED).select(
        "file_name", "line_no", *CSV_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, line and reason of every rejected line (the quarantine)."""
    return parse_lines(lines).where(F.col("status") == REJECTED).select(
        "file_name", "line_no", "line", "reason")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every line of the text files under ``path``, of any size.

    A line ends at a line feed only, or at the end of its file. Spark reads a large file in several
    parts, each in a task of its own, so the lines are first stored with their place within the part;
    the numbers of lines in the parts before then give the place in the file. Storing them also fixes
    the parts, which a second reading may cut elsewhere. Files are expected to be uncompressed.
    """
    staged = f"{new_work_dir(spark, 'numbered_lines')}/lines"
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    text.write.parquet(staged)
    lines = spark.read.schema(text.schema).parquet(staged)
    whole_file = Window.partitionBy("file_name")
    before = whole_file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file_name", "part").agg(
        F.min("row").alias("first_row"), F.count("*").alias("n_lines"), F.max("size").alias("size"),
        F.sum(F.octet_length("line") + 1).alias("n_bytes"))
    # Spark's reader drops a byte-order mark at the start of a file. Its three bytes are then missing
    # from the file's size, which may also lack the last line feed.
    missing = F.col("size") - F.sum("n_bytes").over(whole_file)
    parts = parts.select(
        "file_name", "part", missing.isin(2, 3).alias("marked"),
        (F.coalesce(F.sum("n_lines").over(before), F.lit(0)) + 1 - F.col("first_row")).alias("shift"))
    line_no = F.col("row") + F.col("shift")
    return lines.join(parts, ["file_name", "part"]).select(
        "file_name", line_no.alias("line_no"),
        F.when(F.col("marked") & (line_no == 1), F.concat(F.lit(BOM), "line"))
        .otherwise(F.col("line")).alias("line"))


def write_accepted(lines: DataFrame, path: str, quarantine_path: str) -> None:
    """Write accepted lines as a typed Parquet table and rejected lines to a quarantine table."""
    parsed = parse_lines(lines)
    parsed.where(F.col("status") == ACCEPTED).select("file_name", "line_no", *CSV_COLUMNS) \
        .write.mode("overwrite").parquet(path)
    parsed.where(F.col("status") == REJECTED).select("file_name", "line_no", "line", "reason") \
        .write.mode("overwrite").parquet(quarantine_path)
