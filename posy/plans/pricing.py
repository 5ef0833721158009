"""Prices of sold lines beside the list prices of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.functions.columns import live
from posy.operators.lines import lines_with_bills
from posy.operators.running import running
from posy.plans.staff_edits import product_requests
from posy.sources.tables import ShopTables


def list_price_changes(t: ShopTables) -> DataFrame:
    """Every edit that set a live product's list price: product, at, request_id, list_price."""
    edits = product_requests(t).where("is_valid AND route = '/update_bflower' AND id IS NOT NULL")
    products = t.bunch_flowers.where(live("bunch_flowers")).select(F.col("id_bflower").alias("product"))
    return (edits.select(F.col("id").alias("product"), F.col("received_at").alias("at"), "request_id",
                         F.col("form.price").alias("list_price"))
            .join(products, "product", "left_semi"))


def price_in_force(spark: SparkSession, tables) -> DataFrame:
    """Each sold catalog line with its product's list price when it was ordered, and the edit that had set it.

    Sold lines are live ones of paid live bills.  A product has its stored price until its first
    edit.  Lines and edits run through one order of time per product, and a line takes the last
    price before it; so neither a product in very many lines nor one with very many edits gathers
    its rows in one task.
    """
    t = ShopTables.of(spark, tables)
    bills = t.bill_flower.where(live("bill_flower") & (F.col("status") == 1))
    sold = lines_with_bills(t.bill_detail_flower.where(live("bill_detail_flower") & F.col("id_bflower").isNotNull()), bills,
                            ["id_bflower", "price"], ["create_up"])
    stored_price = t.bunch_flowers.select(F.col("id_bflower").alias("product"), F.col("price").alias("stored_price"))
    lines = (sold.join(stored_price, sold["id_bflower"] == stored_price["product"])
             .select("product", F.col("create_up").alias("at"), F.struct("id_detail_flower", "price", "stored_price").alias("line")))
    edits = list_price_changes(t).select("product", "at", "request_id", F.struct("list_price", "request_id").alias("edit"))
    # A null line comes first, so an edit holds for the lines of its own moment.
    rows = lines.unionByName(edits, allowMissingColumns=True)
    in_force = running(rows, ["product"], ["at", "line", "request_id"], lasts=["edit"]).where("line IS NOT NULL")
    list_price = F.when(F.col("last_edit").isNotNull(), F.col("last_edit.list_price")).otherwise(F.col("line.stored_price"))
    return in_force.select(
        F.col("line.id_detail_flower").alias("id_detail_flower"), F.col("product").alias("id_bflower"), F.col("at").alias("ordered_at"),
        F.col("line.price").alias("price"), list_price.alias("list_price"),
        (F.col("line.price") - list_price).cast("decimal(19,2)").alias("difference"), F.col("last_edit.request_id").alias("request_id"))
