"""Shared schemas and column names for web-activity records, messages and models."""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields of one activity message, in wire order.
RECORD_FIELDS = (
    ("email", T.StringType()),
    ("address", T.StringType()),
    ("avg_session_length", T.DoubleType()),
    ("time_on_app", T.DoubleType()),
    ("time_on_website", T.DoubleType()),
    ("length_of_membership", T.IntegerType()),
)
RECORD_COLUMNS = tuple(name for name, _ in RECORD_FIELDS)
NUMERIC_FEATURES = ("avg_session_length", "time_on_app", "time_on_website", "length_of_membership")
CATEGORICAL_FEATURE = "address"
SPEND_LABEL = "yearly_amount_spent"

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

# Avro schema of one message. The namespace is a valid Avro name; binary data does not carry it.
RECORD_AVRO_SCHEMA = """{
  "namespace": "spendcast.activity",
  "type": "record",
  "name": "web_activity",
  "fields": [
    {"name": "email", "type": "string"},
    {"name": "address", "type": "string"},
    {"name": "avg_session_length", "type": "double"},
    {"name": "time_on_app", "type": "double"},
    {"name": "time_on_website", "type": "double"},
    {"name": "length_of_membership", "type": "int"}
  ]
}"""

# Newer producers add the device that an activity was recorded on.
DEVICE_RECORD_AVRO_SCHEMA = """{
  "namespace": "spendcast.activity",
  "type": "record",
  "name": "web_activity",
  "fields": [
    {"name": "email", "type": "string"},
    {"name": "address", "type": "string"},
    {"name": "avg_session_length", "type": "double"},
    {"name": "time_on_app", "type": "double"},
    {"name": "time_on_website", "type": "double"},
    {"name": "length_of_membership", "type": "int"},
    {"name": "device", "type": "string"}
  ]
}"""

# Training table as declared, not inferred.
ACTIVITY_RECORDS_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType(), False)]
    + [T.StructField(n, t, True) for n, t in RECORD_FIELDS]
    + [T.StructField(SPEND_LABEL, T.DoubleType(), True)]
)

# Header of an exported CSV file and the typed columns it maps to, in file order.
CSV_HEADER = (
    "Email,Address,Avg_Session_length,time_on_app,time_on_website,"
    "length_of_Membership,Yearly_Amount_Spent"
)
CSV_COLUMNS = RECORD_COLUMNS + (SPEND_LABEL,)
CSV_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS] + [
    T.StructField(SPEND_LABEL, T.DoubleType(), True)
])

# One exported line with its position in its file.
EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

# A message as a topic delivers it (the columns of Spark's Kafka source).
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])
MESSAGE_KEY = ("topic", "partition", "offset")

# Offsets committed by a stream run.
COMMITS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("start_offset", T.LongType(), False),
    T.StructField("end_offset", T.LongType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
])

# Registry of fitted linear models.
SAVED_MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType(), False),
    T.StructField("model_name", T.StringType(), False),
    T.StructField("version", T.IntegerType(), False),
    T.StructField("saved_at", T.TimestampType(), False),
    T.StructField("label_col", T.StringType(), False),
    T.StructField("categorical_col", T.StringType(), False),
    T.StructField("category_labels", T.ArrayType(T.StringType()), False),
    T.StructField("numeric_cols", T.ArrayType(T.StringType()), False),
    T.StructField("weights", T.ArrayType(T.DoubleType()), False),
    T.StructField("intercept", T.DoubleType(), False),
    T.StructField("train_rows", T.LongType(), False),
])
