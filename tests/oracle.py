"""Compare a Spark result with the same question asked of DuckDB in SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

SHOP_TABLES = [
    "bunch_flowers", "image_all", "user_customers", "send_flowers", "bill_flower",
    "bill_detail_flower", "detail_flowers", "flowers", "paper", "paper_money", "accessories",
    "shop_requests", "facets", "payment",
]


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, int):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches_sql(df, sql: str, folder: str):
    """The Spark DataFrame has the same columns and rows as ``sql`` over ``folder``."""
    cols, expected = duck_rows(sql, folder)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == list(cols), (df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(normalized(got), normalized(expected)):
        assert a == b, (a, b)
