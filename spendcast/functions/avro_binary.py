"""Bare Avro records, encoded and decoded a batch of messages at a time.

A message value is one Avro datum with no container header, fingerprint or registry prefix:

* a string is a zig-zag varint of its UTF-8 byte length followed by the bytes,
* a double is 8 bytes holding its IEEE-754 bits, least significant byte first,
* an int is a zig-zag varint of at most 5 bytes.

The schema is an argument: the text of an Avro schema of a flat record with such fields. Each field
is read or written for all messages of an Arrow batch in a few array operations, on batches and
streams alike, and without the spark-avro package.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.schema import RECORD_AVRO_SCHEMA

# Outcomes of reading one value.
OK = "ok"
TRAILING_BYTES = "trailing_bytes"
NULL_VALUE = "null_value"
EMPTY = "empty"
MALFORMED = "malformed"
VALID_OUTCOMES = (OK, TRAILING_BYTES)

ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "int": pa.int32()}
INT_BYTES, LONG_BYTES = 5, 10  # of a varint at most


def record_fields(schema: str) -> dict[str, str]:
    """Name and type of each field of a flat Avro record schema, in wire order."""
    fields = {x["name"]: x["type"] for x in json.loads(schema)["fields"]}
    unknown = {str(kind) for kind in fields.values() if str(kind) not in ARROW_TYPES}
    if unknown:
        raise ValueError(f"only string, double and int fields can be read, not {sorted(unknown)}")
    return fields


def _bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array, and where each value begins, with the end last."""
    if not len(values):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset:][:len(values) + 1]
    data = values.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), bounds


def _positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1 and so on of each range, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class _Reader:
    """Reads one field after the other from every message of a batch."""

    def __init__(self, values: pa.Array, rows: np.ndarray) -> None:
        data, bounds = _bytes_of(values)
        self.data = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
        self.at, self.ends = bounds[:-1].copy(), bounds[1:]
        self.complete = rows & (self.at < self.ends)  # messages that hold all fields so far

    def varint(self, most_bytes: int) -> np.ndarray:
        """Signed values; a varint that is cut short or too long makes its message incomplete."""
        value = np.zeros(len(self.at), dtype=np.uint64)
        unfinished = np.flatnonzero(self.complete)
        for k in range(most_bytes):
            inside = self.at[unfinished] < self.ends[unfinished]
            self.complete[unfinished[~inside]] = False
            unfinished = unfinished[inside]
            byte = self.data[self.at[unfinished]]
            value[unfinished] |= (byte & 127).astype(np.uint64) << np.uint64(7 * k)
            self.at[unfinished] += 1
            unfinished = unfinished[byte > 127]
            if not len(unfinished):
                break
        self.complete[unfinished] = False
        if most_bytes == INT_BYTES:
            value &= np.uint64(0xFFFFFFFF)
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def string(self) -> pa.Array:
        sizes = self.varint(LONG_BYTES)
        self.complete &= (sizes >= 0) & (sizes <= self.ends - self.at)
        sizes = np.where(self.complete, sizes, 0)
        text = self.data[_positions(self.at, sizes)]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        self.at += sizes
        beyond_ascii = np.concatenate([[0], np.cumsum(text > 127)])[bounds]
        for row in np.flatnonzero(np.diff(beyond_ascii)):
            try:
                text[bounds[row]:bounds[row + 1]].tobytes().decode("utf-8")
            except UnicodeDecodeError:
                self.complete[row] = False
                text[bounds[row]:bounds[row + 1]] = 0
        return pa.Array.from_buffers(pa.large_string(), len(sizes), [
            None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text)]).cast(pa.string())

    def double(self) -> pa.Array:
        self.complete &= self.at + 8 <= self.ends
        starts = np.where(self.complete, self.at, 0)
        self.at = np.where(self.complete, self.at + 8, self.at)
        found = self.data[starts[:, None] + np.arange(8)]
        return pa.array(np.ascontiguousarray(found).view("<f8").ravel())

    def int(self) -> pa.Array:
        return pa.array(self.varint(INT_BYTES).astype(np.int32))


def decode_batch(values: pa.Array, schemas: list[dict[str, str]]) -> pa.StructArray:
    """``outcome`` and the fields of all schemas, each value read by the first schema it fits."""
    present = values.is_valid().to_numpy(zero_copy_only=False)
    unread, whole = present, np.zeros(len(values), dtype=bool)
    found: dict[str, pa.Array] = {}
    for fields in schemas:
        reader = _Reader(values, unread)
        columns = {name: getattr(reader, kind)() for name, kind in fields.items()}
        fits = pa.array(reader.complete)
        for name, column in columns.items():
            earlier = found.get(name, pa.nulls(len(values), column.type))
            found[name] = pc.if_else(fits, column, earlier)
        whole |= reader.complete & (reader.at == reader.ends)
        unread = unread & ~reader.complete
    sizes = pc.binary_length(values).fill_null(0).to_numpy(zero_copy_only=False)
    outcome = np.select([~present, sizes == 0, whole, ~unread],
                        [NULL_VALUE, EMPTY, OK, TRAILING_BYTES], MALFORMED)
    return pa.StructArray.from_arrays([pa.array(outcome.astype(object), pa.string()),
                                       *found.values()], names=["outcome", *found])


def decode_records(df: DataFrame, value_col: str = "value",
                   schemas: tuple[str, ...] = (RECORD_AVRO_SCHEMA,)) -> DataFrame:
    """Append ``outcome`` and the record fields decoded from the binary column ``value_col``.

    ``schemas`` are Avro schema texts, newest first. A value is read by the first one of which it
    begins with a complete record; fields that this schema lacks are null.

    ``outcome`` is one of ``ok`` (exactly one record), ``trailing_bytes`` (a complete record
    followed by more bytes, which are ignored), ``null_value``, ``empty`` or ``malformed``
    (cut short, a negative or oversized length, a varint that is too long, or a string that is
    not valid UTF-8). The fields are null unless the outcome is ``ok`` or ``trailing_bytes``.
    Every input row is kept; filter on ``outcome`` to split valid from invalid messages.

    Only the value is sent to Python. Apply filters on envelope columns (topic, partition, offset,
    time) before decoding to have them reach the scan.
    """
    fields = [record_fields(schema) for schema in schemas]
    kinds = {name: kind for found in fields for name, kind in found.items()}

    def decode(values: pa.Array) -> pa.Array:
        return decode_batch(values, fields)

    columns = ", ".join(f"`{name}` {kind}" for name, kind in {"outcome": "string", **kinds}.items())
    # Not deterministic for the optimizer, so that no filter above makes it decode a second time.
    decoded = F.arrow_udf(decode, f"struct<{columns}>").asNondeterministic()
    return df.withColumn("__record", decoded(F.col(value_col))) \
        .select(*[F.col(f"`{name}`") for name in df.columns], "__record.*")


def _varint_bytes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the zig-zag varints of signed values, and how many each takes."""
    coded = ((values << 1) ^ (values >> 63)).view(np.uint64)
    shifts = np.arange(0, 7 * LONG_BYTES, 7, dtype=np.uint64)
    groups = coded[:, None] >> shifts
    sizes = np.maximum((groups != 0).sum(axis=1), 1)
    more = np.arange(LONG_BYTES) < sizes[:, None] - 1
    groups = (groups & np.uint64(127)).astype(np.uint8) | (more * np.uint8(128))
    return groups[np.arange(LONG_BYTES) < sizes[:, None]], sizes


def encode_batch(records: pa.StructArray, fields: dict[str, str]) -> pa.Array:
    """The bare record of each row; null where a field is null."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []  # bytes of all rows, and bytes per row
    complete = np.ones(len(records), dtype=bool)
    for column, kind in zip(records.flatten(), fields.values()):
        complete &= column.is_valid().to_numpy(zero_copy_only=False)
        if kind == "string":
            data, bounds = _bytes_of(column)
            parts.append(_varint_bytes(np.diff(bounds)))
            parts.append((data[bounds[0]:bounds[-1]], np.diff(bounds)))
        elif kind == "double":
            numbers = column.fill_null(0.0).to_numpy(zero_copy_only=False)
            numbers = np.where(np.isnan(numbers), np.nan, numbers).astype("<f8")  # one form of NaN
            parts.append((numbers.view(np.uint8), np.full(len(numbers), 8)))
        else:
            parts.append(_varint_bytes(column.fill_null(0).to_numpy(zero_copy_only=False)
                                       .astype(np.int64)))
    sizes = np.sum([size for _, size in parts], axis=0, dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out, at = np.empty(bounds[-1], dtype=np.uint8), bounds[:-1].copy()
    for data, size in parts:
        out[_positions(at, size)] = data
        at += size
    values = pa.Array.from_buffers(pa.large_binary(), len(records), [
        None, pa.py_buffer(bounds), pa.py_buffer(out)]).cast(pa.binary())
    return pc.if_else(pa.array(complete), values, pa.scalar(None, pa.binary()))


def encode_columns(prefix: str = "", schema: str = RECORD_AVRO_SCHEMA) -> Column:
    """Bare Avro encoding of the schema's fields, from the columns of the same names (optionally
    prefixed); null when any field is null."""
    fields = record_fields(schema)

    def encode(records: pa.Array) -> pa.Array:
        return encode_batch(records, fields)

    record = F.struct(*[F.col(prefix + name).cast(kind).alias(name)
                        for name, kind in fields.items()])
    return F.arrow_udf(encode, "binary")(record)
