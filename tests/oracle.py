"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0)
                 for v in row)


def _sortable(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(df, sql: str, tables_dir: str, columns: list[str] | None = None) -> int:
    """Rows of ``df`` equal the rows of ``sql`` as multisets (floats compared closely)."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, tables_dir)
    assert s_names == d_names, (s_names, d_names)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_sorted = sorted(s_rows, key=_sortable)
    d_sorted = sorted(d_rows, key=_sortable)
    for srow, drow in zip(s_sorted, d_sorted):
        if not all(_close(a, b) for a, b in zip(srow, drow)):
            raise AssertionError(f"row differs:\n spark  {srow}\n duckdb {drow}")
    return len(s_rows)
