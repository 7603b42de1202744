"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb

TABLES = ("category", "menu_item", "ingredient", "stock_supplier", "patron", "order_header",
          "order_item", "payment", "order_request", "cancel_request", "restock_request",
          "master_change")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f") if v == v.quantize(decimal.Decimal("0.01")) else format(v.normalize(), "f")
    if isinstance(v, float):
        return norm(decimal.Decimal(repr(round(v, 6))))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return json.dumps({k: norm(x) for k, x in v.items()}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        return json.dumps([norm(x) for x in v])
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got, want = spark_rows(spark_df), duck_rows(con, sql)
    if not ordered:
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
