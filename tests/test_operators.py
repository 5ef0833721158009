"""The generic operators on tiny frames, against expected rows written out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from posy.functions.columns import bouquets, email_key, whole_number
from posy.operators.changes import first_per_key, insert_rows, last_per_key, soft_delete, stable_id, update_by_key
from posy.operators.images import image_summary
from posy.operators.lines import distinct_lines, lines_with_bills
from posy.operators.stock import tier_counts

T = dt.datetime(2025, 3, 1)
OLD = dt.datetime(2024, 1, 1)


def test_update_by_key_with_and_without_live_guard(spark):
    target = spark.createDataFrame([("a", 1, None), ("b", 2, OLD), ("c", 3, None)],
                                   "k STRING, v INT, gone TIMESTAMP_NTZ")
    changes = spark.createDataFrame([("a", 10), ("b", 20), ("x", 99)], "k STRING, v INT")
    guarded = {r.k: r.v for r in update_by_key(target, "k", changes, ["v"], live_col="gone").collect()}
    assert guarded == {"a": 10, "b": 2, "c": 3}
    unguarded = {r.k: r.v for r in update_by_key(target, "k", changes, ["v"]).collect()}
    assert unguarded == {"a": 10, "b": 20, "c": 3}


def test_soft_delete_restamps_deleted_rows(spark):
    target = spark.createDataFrame([("a", None), ("b", OLD), ("c", None)], "k STRING, gone TIMESTAMP_NTZ")
    stamps = spark.createDataFrame([("a", T), ("b", T)], "k STRING, stamp TIMESTAMP_NTZ")
    got = {r.k: r.gone for r in soft_delete(target, "k", stamps, "gone").collect()}
    assert got == {"a": T, "b": T, "c": None}


def test_last_and_first_per_key_break_ties_by_later_order_columns(spark):
    df = spark.createDataFrame([("k", T, 2, "second"), ("k", T, 1, "first"), ("k", OLD, 9, "oldest")],
                               "key STRING, at TIMESTAMP_NTZ, rid BIGINT, v STRING")
    assert last_per_key(df, ["key"], ["at", "rid"]).collect()[0].v == "second"
    assert first_per_key(df, ["key"], ["at", "rid"]).collect()[0].v == "oldest"


def test_stable_id_is_repeatable_and_separates_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, "a")], "x STRING, y STRING")
    ids = [r.i for r in df.select(stable_id("x", "y").alias("i")).collect()]
    assert ids[0] == ids[1] != ids[2]
    assert len(ids[0]) == 36 and ids[0].count("-") == 4


def test_insert_rows_fills_defaults_and_nulls(spark):
    target = spark.createDataFrame([("a", 1, "x")], "k STRING, role INT, note STRING")
    rows = spark.createDataFrame([("b",)], "k STRING")
    got = sorted(tuple(r) for r in insert_rows(target, rows, defaults={"role": 0}).collect())
    assert got == [("a", 1, "x"), ("b", 0, None)]


def test_image_summary_counts_and_first_urls(spark):
    images = spark.createDataFrame([("p", "/b", None), ("p", "/a", OLD), ("p", None, None), ("q", "/c", OLD)],
                                   "id_bflower STRING, url_image STRING, delete_at TIMESTAMP_NTZ")
    got = {r.id_bflower: (r.n_any, r.n_live, r.live_url, r.any_url, r.n_live_url)
           for r in image_summary(images).collect()}
    assert got == {"p": (3, 2, "/b", "/a", 1), "q": (1, 0, None, "/c", 0)}


def test_lines_keep_one_copy_and_join_only_existing_bills(spark):
    lines = spark.createDataFrame([("l1", "b1", 2), ("l1", "b1", 2), ("l2", "b9", 5), ("l3", None, 1)],
                                  "id_detail_flower STRING, bill_id_flower STRING, amount INT")
    assert distinct_lines(lines, ["amount"]).count() == 3
    bills = spark.createDataFrame([("b1", 1)], "id_bill_flower STRING, status INT")
    got = [(r.id_detail_flower, r.amount, r.status) for r in
           lines_with_bills(lines, bills, ["amount"], ["status"]).collect()]
    assert got == [("l1", 2, 1)]


def test_tier_counts_and_bouquets(spark):
    df = spark.createDataFrame([(8, 2), (3, 1), (0, 5), (-2, 1), (4, 0), (None, 1)], "a INT, r INT")
    assert [r.q for r in df.select(bouquets("a", "r").alias("q")).collect()] == [4, 3, 0, -2, None, None]
    row = tier_counts(df, bouquets("a", "r")).collect()[0]
    assert tuple(row) == (6, 1, 1, 1)


def test_request_field_helpers(spark):
    df = spark.createDataFrame([(" Ann@Shop.example\t", "3"), ("x@y", "2.5"), ("z", "2450.0.00")],
                               "e STRING, n STRING")  # made-up addresses for the test
    got = [(r.k, r.w) for r in df.select(email_key("e").alias("k"), whole_number(F.col("n")).alias("w")).collect()]
    assert got == [("ann@shop.example", 3), ("x@y", None), ("z", None)]


def test_each_line_of_a_large_bill_counts_once(spark):
    from posy.operators.lines import lines_with_bills
    rows = [(f"h{i}", "large", 1) for i in range(400)] + [(f"c{i}", f"b{i}", 2) for i in range(100)]
    rows += [("h0", "large", 1)] * 50 + [("n", None, 1)]
    lines = spark.createDataFrame(rows, "id_detail_flower STRING, bill_id_flower STRING, amount INT")
    bills = spark.createDataFrame([("large", 1)] + [(f"b{i}", 2) for i in range(100)], "id_bill_flower STRING, s INT")
    found = sorted(tuple(r) for r in lines_with_bills(lines, bills, ["amount"], ["s"]).select("id_detail_flower", "s").collect())
    assert found == sorted({(line, 1 if bill == "large" else 2) for line, bill, _ in rows if bill})
