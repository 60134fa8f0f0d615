"""Helpers shared by the tests: comparing a job with its reference SQL in DuckDB."""

from __future__ import annotations

import collections
import datetime
import decimal
import glob
import os

import duckdb


def normal(value):
    """A hashable, engine-neutral form of a value (lists, maps, structs, bytes, times)."""
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(sorted((normal(k), normal(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normal(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    return value


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` with every table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(normal(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(normal(v) for v in row) for row in df.collect()]


def difference(expected: list[tuple], got: list[tuple]) -> tuple[list, list]:
    """Rows missing from ``got`` and rows ``got`` has in excess, as multisets."""
    want, have = collections.Counter(expected), collections.Counter(got)
    return list((want - have).elements()), list((have - want).elements())
