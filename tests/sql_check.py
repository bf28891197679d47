"""Comparing a Spark result with equivalent SQL run by DuckDB over the same tables."""

import datetime
import math
import os

import duckdb

TABLES = ("quote_rows", "topic_messages", "bucket_events", "loaded_files", "stock", "lookup_requests")


def duckdb_result(tables_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pylist()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(u, v, rel_tol):
    if isinstance(u, float) and isinstance(v, float) and rel_tol:
        return math.isclose(u, v, rel_tol=rel_tol)
    return u == v


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel_tol: float = 1e-9) -> int:
    """The Spark DataFrame and the SQL give the same multiset of rows; returns the row count."""
    columns = spark_df.columns
    got = spark_df.toArrow().to_pylist()
    want = duckdb_result(tables_dir, sql)
    if want:
        assert sorted(columns) == sorted(want[0].keys()), (columns, list(want[0].keys()))
    a = sorted((tuple(_norm(r[c]) for c in columns) for r in got), key=_key)
    b = sorted((tuple(_norm(r[c]) for c in columns) for r in want), key=_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from the SQL"
    for x, y in zip(a, b):
        assert all(_close(u, v, rel_tol) for u, v in zip(x, y)), (x, y)
    return len(a)
