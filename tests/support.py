"""Shared test helpers: a DuckDB catalog over a data folder and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shards", "tenants", "tenant_rows", "requests", "sessions", "session_log", "row_edits",
          "desired_indexes", "catalog_objects", "catalog_indexes", "catalog_index_columns",
          "index_proposals", "snapshots", "snapshot_rows", "erasures", "pages"]


def data_root(scale: str = "sf0.01") -> str:
    """A data folder below TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or the odd-rows copy."""
    base = os.environ["TEST_DATA_DIR"]
    if scale == "odd":
        return os.path.join(os.path.dirname(base.rstrip("/")), "odd") \
            if not os.path.isdir(os.path.join(base, "odd")) else os.path.join(base, "odd")
    return os.path.join(base, scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    cols, got = spark_rows(df)
    ecols, exp = duck_rows(con, sql)
    assert cols == ecols, f"columns {cols} != {ecols}"
    g, e = normalise(got, digits), normalise(exp, digits)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(
            f"{len(g)} vs {len(e)} rows; only in Spark: {sorted(gs - es, key=str)[:5]}; "
            f"only in SQL: {sorted(es - gs, key=str)[:5]}")
