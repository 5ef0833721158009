"""Change feed for systems that hold a copy of the shop's tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.functions.columns import live
from posy.operators.snapshots import snapshot_changes
from posy.plans.deletes import apply_admin_soft_deletes
from posy.plans.staff_edits import added_products, apply_catalog_edits, apply_order_edits
from posy.sources.schema import KEY_COL
from posy.sources.tables import ShopTables, stored

FEED_TABLES = ["bunch_flowers", "image_all", "bill_flower", "bill_detail_flower", "detail_flowers", "send_flowers"]


def after_staff_requests(spark: SparkSession, tables) -> ShopTables:
    """The tables after all staff edits of products and orders and all staff deletes."""
    t = ShopTables.of(spark, tables)
    edited = t.with_tables(**apply_catalog_edits(spark, t, keep=partial(stored, name="product_changes")).tables,
                           **apply_order_edits(spark, t, keep=partial(stored, name="order_changes")).tables)
    return edited.with_tables(**apply_admin_soft_deletes(spark, edited).tables)


def staff_change_feed(spark: SparkSession, tables) -> DataFrame:
    """Live rows that staff requests added, removed or changed, with the changed columns.

    A product that staff added is named by its request, as the copying system gives it an id of its own.
    """
    t = ShopTables.of(spark, tables)
    after = after_staff_requests(spark, t)
    feeds = [snapshot_changes(t.table(name).where(live(name)), after.table(name).where(live(name)), KEY_COL[name])
             .select(F.lit(name).alias("table_name"), "id", "change", "changed_columns") for name in FEED_TABLES]
    new = added_products(t).select(F.col("id_bflower").alias("id"), F.lit("bunch_flowers").alias("table_name"),
                                   F.col("request_id").cast("string").alias("request"))
    return (reduce(DataFrame.unionByName, feeds).join(new, ["table_name", "id"], "left")
            .select("table_name", F.coalesce("request", "id").alias("id"), "change", "changed_columns"))
