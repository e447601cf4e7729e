"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["products", "stores", "sales_raw", "inventory_snapshot", "campaign_plan", "product_catalog"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(x) if not isinstance(x, float) else f"{x:.6e}")) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-9):
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    ref_cols, ref = duckdb_rows(folder, sql)
    assert [c.lower() for c in ref_cols] == [c.lower() for c in cols], (ref_cols, cols)
    ref = [tuple(_norm(x) for x in r) for r in ref]
    assert len(got) == len(ref), f"row count {len(got)} != reference {len(ref)}"
    got_sorted = sorted(got, key=_key)
    ref_sorted = sorted(ref, key=_key)
    bad = [(g, r) for g, r in zip(got_sorted, ref_sorted) if not all(_close(x, y, rel) for x, y in zip(g, r))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
