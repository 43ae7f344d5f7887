import math
import random
import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions.avro_binary import decode_records, encode_columns
from spendcast.schema import RECORD_COLUMNS, RECORD_SCHEMA

from conftest import sf_dir
from plain_avro import read_record, write_record

# Golden bytes written by the Apache Avro library for records of this schema.
GOLDEN = [
    (("a@a.com", "USA", 35.5, 15.0, 38.0, 120),
     "0e6140612e636f6d065553410000000000c041400000000000002e400000000000004340f001"),
    (("b@a.com", "INDIA", 15.5, 10.0, 38.0, 90),
     "0e6240612e636f6d0a494e4449410000000000002f4000000000000024400000000000004340b401"),
    (("", "é", -0.0, 1.0, -2.5, -2147483648),
     "0004c3a90000000000000080000000000000f03f00000000000004c0ffffffff0f"),
]


def _bits(x: float) -> int:
    """Bit pattern of a double; every NaN maps to one value, as a double column holds it."""
    if math.isnan(x):
        return -1
    return struct.unpack("<q", struct.pack("<d", x))[0]


def test_encode_matches_golden_bytes(spark):
    df = spark.createDataFrame([g[0] for g in GOLDEN], RECORD_SCHEMA)
    got = [bytes(r.value).hex() for r in df.select(encode_columns().alias("value")).collect()]
    assert got == [g[1] for g in GOLDEN]


def test_decode_golden_bytes(spark):
    df = spark.createDataFrame([(bytearray.fromhex(g[1]),) for g in GOLDEN], "value binary")
    rows = decode_records(df).collect()
    for row, (fields, _) in zip(rows, GOLDEN):
        assert row.outcome == "ok"
        got = tuple(row[c] for c in RECORD_COLUMNS)
        assert got[:2] == fields[:2] and got[5] == fields[5]
        assert [_bits(x) for x in got[2:5]] == [_bits(x) for x in fields[2:5]]


def test_doubles_round_trip_bit_exact(spark):
    rng = random.Random(7)
    specials = [0.0, -0.0, float("inf"), float("-inf"), 5e-324, -5e-324, 2.2250738585072014e-308,
                2.225073858507201e-308, 1.7976931348623157e308, 1.0, -1.0, 0.1, 2.0 ** -1022,
                2.0 ** 1023, 3.5497e+01, 1e-310]
    randoms = [struct.unpack("<d", struct.pack("<Q", rng.getrandbits(64)))[0] for _ in range(3000)]
    values = [v for v in specials + randoms if not math.isnan(v)]
    members = [0, 1, -1, 63, 64, -64, -65, 2**31 - 1, -2**31, 8191, -8192, 123456789]
    rows = [("e" * (i % 300), "ü" * (i % 70), v, -v, v / 3.0, members[i % len(members)])
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("value", encode_columns())
    out = decode_records(df.select("value", *[
        F.col(c).alias("orig_" + c) for c in RECORD_COLUMNS]))
    for r in out.collect():
        assert r.outcome == "ok"
        assert bytes(r.value) == write_record(*[r["orig_" + c] for c in RECORD_COLUMNS])
        for c in RECORD_COLUMNS[2:5]:
            assert _bits(r[c]) == _bits(r["orig_" + c])
        assert r.email == r.orig_email and r.address == r.orig_address
        assert r.length_of_membership == r.orig_length_of_membership


def test_nan_encodes_as_canonical_bits(spark):
    df = spark.createDataFrame([("a", "b", float("nan"), 1.0, 2.0, 3)], RECORD_SCHEMA)
    value = bytes(df.select(encode_columns().alias("v")).first().v)
    assert value[4:12] == bytes.fromhex("000000000000f87f")


def test_edge_values(spark):
    # Hand-made byte strings for the test: cut short, trailing bytes, bad UTF-8, JSON text.
    good = write_record("x@y.z", "UK", 1.5, 2.5, 3.5, -7)
    cases = [None, b"", good, good + b"\x04ab", good[:-1], good[:10], b'{"Email": "x"}',
             b"\x04\xff\xfe\x02A" + bytes(24) + b"\x02", b"\x01", b"\x80" * 12,
             b"\x02a\x02b" + bytes(24) + b"\xff\xff\xff\xff\x7f",
             b"\x02a\x02b" + bytes(24) + b"\xff\xff\xff\xff\x8f\x01"]
    df = spark.createDataFrame([(bytearray(c) if c is not None else None,) for c in cases],
                               T.StructType([T.StructField("value", T.BinaryType())]))
    rows = decode_records(df).collect()
    for case, row in zip(cases, rows):
        outcome, fields = read_record(case)
        assert row.outcome == outcome, case
        if fields:
            assert tuple(row[c] for c in RECORD_COLUMNS) == fields


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_decode_matches_plain_reader_on_messages(spark, sf):
    df = spark.read.parquet(f"{sf_dir(sf)}/web_messages.parquet").select("value")
    rows = decode_records(df).collect()
    assert rows
    for row in rows:
        outcome, fields = read_record(None if row.value is None else bytes(row.value))
        assert row.outcome == outcome
        if fields:
            got = tuple(row[c] for c in RECORD_COLUMNS)
            assert got[:2] == fields[:2] and got[5] == fields[5]
            assert [_bits(x) for x in got[2:5]] == [_bits(x) for x in fields[2:5]]
