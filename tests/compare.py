"""Comparison of a Spark result with a reference result, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("activity_records", "activity_export_lines", "web_messages", "ingest_commits",
          "saved_models")


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """(column names, rows) of ``sql`` over the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x) if not isinstance(x, float) else round(x, 6))
                 for x in row)


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} reference rows"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol), (x, y)
            else:
                assert u == v, (x, y)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(r) for r in pdf.itertuples(index=False, name=None)]
