"""New table versions written by the change jobs agree with the jobs' summaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from posy.plans import carts, checkout, deletes, fulfilment
from posy.plans.carts import open_bill_per_user
from posy.sources.tables import ShopTables


def test_cart_adds_land_in_each_users_open_bill(spark, sf001):
    r = carts.apply_cart_adds(spark, sf001)
    bills = open_bill_per_user(r.bill_flower)
    lines = r.bill_detail_flower
    found = (r.summary.join(bills, r.summary["user_id"] == bills["user_customers_id"])
             .join(lines, (lines["bill_id_flower"] == bills["open_bill"]) & (lines["id_bflower"] == r.summary["id_bflower"])
                   & (lines["amount"] == r.summary["amount"]), "left_semi"))
    assert found.count() == r.summary.count()
    assert r.bill_flower.count() == ShopTables(spark, sf001).bill_flower.count() + \
        r.summary.where("created_bill").select("user_id").distinct().count()


def test_cascade_stamps_exactly_the_summary_rows(spark, sf001):
    r = deletes.apply_soft_delete_cascade(spark, sf001)
    stamp = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    stamped_bills = r.tables["bill_flower"].where(F.col("delete_up") == stamp).count()
    stamped_lines = r.tables["bill_detail_flower"].where(F.col("delete_up") == stamp).select("id_detail_flower")
    counts = {row.table_name: row["count"] for row in r.summary.groupBy("table_name").count().collect()}
    assert stamped_bills == counts["bill_flower"]
    assert stamped_lines.distinct().count() == counts["bill_detail_flower"]
    assert r.tables["bill_detail_flower"].count() == ShopTables(spark, sf001).bill_detail_flower.count()


def test_checkout_moves_lines_to_the_new_bills(spark, sf001):
    r = checkout.apply_checkout_products(spark, sf001)
    new_bill_ids = r.bill_flower.join(ShopTables(spark, sf001).bill_flower, "id_bill_flower", "left_anti")
    assert new_bill_ids.count() == r.summary.count()
    on_new = r.bill_detail_flower.join(new_bill_ids, r.bill_detail_flower["bill_id_flower"] ==
                                       new_bill_ids["id_bill_flower"], "left_semi")
    expected = r.summary.agg(F.sum("moved_lines") + F.sum("inserted_lines")).collect()[0][0]
    # A line moved by two requests counts in both summaries but sits on one bill.
    assert on_new.select("id_detail_flower").distinct().count() <= expected


def test_depletion_tables_match_the_summary(spark, sf001):
    summary = {(r.material, r.id): r.amount_after for r in fulfilment.deplete_stock(spark, sf001).collect()}
    new = fulfilment.apply_deplete_stock(spark, sf001)
    got = {("flowers", r.id_flower): r.amount_flower for r in new["flowers"].collect()}
    got.update({("paper", r.id_paper): r.amount_paper for r in new["paper"].collect()})
    got.update({("paper_money", r.id_pm): r.amount_pm for r in new["paper_money"].collect()})
    for key, after in summary.items():
        assert got[key] == after
