"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("customers", "products", "shop_orders", "order_items", "order_files")


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches(df, sql: str, tables_dir: str, ordered: bool = False):
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in actual]
        e = [tuple(_norm(v) for v in r) for r in expected]
        assert a == e
    else:
        a, e = normalize(actual), normalize(expected)
        if a != e:
            missing = [r for r in e if r not in a][:5]
            extra = [r for r in a if r not in e][:5]
            raise AssertionError(f"rows differ; missing {missing}; extra {extra}")


def plan(df) -> str:
    """How Spark means to run a query, before it has seen any size."""
    return df._jdf.queryExecution().executedPlan().toString()
