"""Table loading and reference checks against their SQL statements and edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from posy.plans import integrity
from posy.sources.tables import ShopTables
from tests.oracle import assert_matches_sql

CASES = [
    (integrity.load_shop_tables, integrity.LOAD_SHOP_TABLES_SQL),
    (integrity.dangling_references, integrity.DANGLING_REFERENCES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)


def test_load_counts_copies_conflicts_and_null_keys(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [
        {"id_flower": 1, "name": "rose", "amount_flower": 5, "ratio_flower": 1},
        {"id_flower": 1, "name": "rose", "amount_flower": 5, "ratio_flower": 1},   # exact copy
        {"id_flower": 2, "name": "lily", "amount_flower": 5, "ratio_flower": 1},
        {"id_flower": 2, "name": "lily", "amount_flower": 6, "ratio_flower": 1},   # same key, differs
        {"id_flower": None, "name": "ghost", "amount_flower": 1, "ratio_flower": 1, "delete_up": ts},
    ]
    t = ShopTables.from_rows(spark, {"flowers": rows})
    got = {r.table_name: tuple(r)[1:] for r in integrity.load_shop_tables(spark, t).collect()}
    assert got["flowers"] == (5, 1, 1, 3)
    assert got["paper"] == (0, 0, 0, 0)


def test_load_writes_typed_and_quarantine_tables(spark, sf0001, scratch):
    counts = {r.table_name: r for r in integrity.load_shop_tables(spark, sf0001, out=scratch).collect()}
    written = spark.read.parquet(f"{scratch}/bill_detail_flower").count()
    assert written == counts["bill_detail_flower"].rows_written
    bad = spark.read.parquet(f"{scratch}/_quarantine/bill_detail_flower")
    assert bad.agg({"copies": "sum"}).collect()[0][0] in (None, counts["bill_detail_flower"].rows_bad)


def test_load_rejects_mistyped_export(spark, scratch):
    spark.createDataFrame([(1, "x")], "id_flower STRING, name STRING").write.parquet(f"{scratch}/flowers.parquet")
    with pytest.raises(ValueError, match="flowers"):
        integrity.load_shop_tables(spark, scratch)
