"""Replay the request log against a snapshot of the shop to produce the next snapshot.

Customers' cart requests act on each other in received order: an amount added before a line
is edited is overwritten, one added before the line is deleted is lost, one added before a
checkout takes the line along is paid for, and what is added later starts a new line.
:func:`adds_in_order` settles which line each add-to-cart request meets, so edits, deletes,
checkouts and what is left to add can then be applied table-wide.

Staff requests (bill updates with stock depletion, soft deletes) are applied after the
customers' ones, in received order among themselves: stock is drawn for the lines that a bill
has in the end.

The order lines outgrow everything else, so they are shuffled by line id once and written once:
all changes to lines that exist meet there, and lines that requests create are added to them.
What the carts hold is settled before, on the lines of open carts alone.  Intermediate results and
the new tables are written to a run folder under the cluster's checkpoint folder and read back,
so later plans do not carry the lineage of all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posy.functions.columns import as_int
from posy.plans import accounts, carts, checkout, deletes, fulfilment
from posy.session import ensure_checkpoint_dir, run_folder
from posy.sources.schema import DELETED_COL, EXPORTED_TABLES
from posy.sources.tables import ShopTables, written


class _Run:
    """Writes results of one replay under its own folder and reads them back."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = run_folder(spark, "replay_requests", ensure_checkpoint_dir(spark))

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        return written(self.spark, df, f"{self.root}/{name}")

    def fix(self, t: ShopTables, tables: dict[str, DataFrame]) -> ShopTables:
        return t.with_tables(**{name: self.keep(name, df) for name, df in tables.items()})


def leaving_lines(t: ShopTables) -> DataFrame:
    """``line_id, left_at`` of each request that deletes a cart line or takes it along to a checkout."""
    return (carts.dropped_cart_lines(t.shop_requests).unionByName(checkout.cart_line_moves(t))
            .select("line_id", F.struct("received_at", "request_id").alias("left_at")))


def adds_in_order(t: ShopTables, open_bills: DataFrame, cart_lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """Add-to-cart requests that still count once all edits, deletes and checkouts are applied.

    ``cart_lines`` are the product lines of ``open_bills``, ``leaves`` comes from :func:`leaving_lines`.
    Where ``left_at`` is null, a request counts towards the open cart as it is then; else towards
    the line ``line_id``, before that left the cart.

    A request adds to the line of its product with the smallest id among those still in the
    open cart.  So each line takes the requests between the last leave of all smaller ids and
    its own; of lines that leave together (or stay) only the smallest id takes any.  A cart
    filled by the shop has one line per product; where it has more, those that stay all get
    the amount of the smallest id, whichever of them was edited since.
    """
    at = F.struct("received_at", "request_id")
    events = (leaves.select("line_id", "left_at", F.lit(None).alias("edited_at"))
              .union(carts.cart_line_edits(t.shop_requests).select("id_detail_flower", F.lit(None), at))
              .groupBy("line_id").agg(F.min("left_at").alias("left_at"), F.max("edited_at").alias("edited_at")))
    in_cart = (cart_lines.join(open_bills, F.col("bill_id_flower") == F.col("open_bill"))
               .select(F.col("user_customers_id").alias("_user"), F.col("id_bflower").alias("_product"),
                       F.col("id_detail_flower").alias("line_id"))
               .join(events, "line_id", "left"))
    before = Window.partitionBy("_user", "_product").orderBy("line.line_id").rowsBetween(Window.unboundedPreceding, -1)
    takers = (in_cart.groupBy("_user", "_product", "left_at").agg(F.min(F.struct("line_id", "edited_at")).alias("line"))
              .withColumn("since", F.max("left_at").over(before))
              .withColumn("stayed", F.coalesce(F.max(F.isnull("left_at")).over(before), F.lit(False)))
              .where("NOT stayed AND (since IS NULL OR left_at IS NULL OR left_at > since)"))
    adds = carts.add_cart_requests(t.shop_requests).withColumn("at", at)
    met = adds.join(takers, (F.col("cart_user") == F.col("_user")) & (F.col("id_bflower") == F.col("_product"))
                    & (F.col("since").isNull() | (F.col("at") > F.col("since")))
                    & (F.col("left_at").isNull() | (F.col("at") < F.col("left_at"))), "left")
    return (met.where("line.edited_at IS NULL OR at > line.edited_at")
            .select(*[c for c in adds.columns if c != "at"], "left_at", "line.line_id"))


def _with_gains(lines: DataFrame, gains: DataFrame) -> DataFrame:
    joined = lines.join(gains, lines["id_detail_flower"] == gains["line_id"], "left")
    total = as_int(F.col("amount") + F.coalesce("gained", F.lit(0)))
    return joined.select(*[total.alias(c) if c == "amount" else F.col(c) for c in lines.columns])


def _without(lines: DataFrame, ids: DataFrame) -> DataFrame:
    return lines.join(ids, lines["id_detail_flower"] == ids[ids.columns[0]], "left_anti")


def replay_snapshot(spark: SparkSession, tables) -> ShopTables:
    """The next snapshot: the whole request log applied to ``tables``; each table is written once."""
    run = _Run(spark)
    t = ShopTables.of(spark, tables)

    def with_lines(lines: DataFrame) -> ShopTables:
        return t.with_tables(bill_detail_flower=lines)

    def staff_deleted(lines: DataFrame) -> DataFrame:
        return deletes.apply_admin_soft_deletes(spark, with_lines(lines)).tables["bill_detail_flower"]

    # The open carts: what their lines hold after edits, and what is added to lines before they leave and to those that stay.
    open_bills = run.keep("open_bills", carts.open_bill_per_user(t.bill_flower))
    cart_lines = run.keep("cart_lines", carts.open_cart_lines(t, open_bills).where(F.col("id_bflower").isNotNull()))
    leaves = run.keep("leaves", leaving_lines(t))
    adds = run.keep("adds", adds_in_order(t, open_bills, cart_lines, leaves))
    gains = adds.where("left_at IS NOT NULL").groupBy("line_id").agg(F.sum("amount").alias("gained"))
    totals = run.keep("cart_totals", carts.cart_key_totals(adds.where("left_at IS NULL")))
    staying = run.keep("staying", carts.apply_cart_line_updates(spark, with_lines(_without(cart_lines, leaves)))[1])

    # All other lines: each change is a join on the line id, so they share one shuffle.
    others = staff_deleted(_without(t.bill_detail_flower, staying.select("id_detail_flower")))
    others = _with_gains(carts.apply_cart_line_updates(spark, with_lines(others))[1], gains)
    others = carts.apply_cart_line_deletes(spark, with_lines(others))[1]
    p = checkout.apply_checkout_products(spark, with_lines(others))
    c = checkout.apply_checkout_custom(spark, t.with_tables(send_flowers=p.send_flowers, bill_flower=p.bill_flower))
    r = carts.apply_cart_totals(t.with_tables(bill_flower=c.bill_flower, bill_detail_flower=staying), totals, batch="replay",
                                open_bills=open_bills, cart_lines=staying, keep=lambda rows: run.keep("cart_rows", rows))
    added = p.new_lines.unionByName(c.new_lines).unionByName(r.bill_detail_flower)
    t = run.fix(t, {"send_flowers": c.send_flowers, "detail_flowers": c.detail_flowers,
                    "bill_detail_flower": p.old_lines.unionByName(staff_deleted(added)),
                    "user_customers": accounts.apply_registrations(spark, t).user_customers})

    f = fulfilment.apply_fulfilment(spark, t.with_tables(bill_flower=r.bill_flower),
                                    keep=lambda draws: run.keep("draws", draws))
    d = deletes.apply_admin_soft_deletes(spark, t).tables
    return run.fix(t, {"bill_flower": f.bill_flower, **f.materials,
                       **{name: df for name, df in d.items() if name != "bill_detail_flower"}})


def replay_requests(spark: SparkSession, tables, out: str | None = None) -> DataFrame:
    """Replay the whole request log; per table, rows and live rows before and after.

    With ``out``, the next snapshot is written there, one folder per table.
    """
    before = ShopTables.of(spark, tables)
    after = replay_snapshot(spark, before)
    if out is not None:
        for name in EXPORTED_TABLES:
            after.table(name).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    parts = None
    for name in EXPORTED_TABLES:
        deleted = DELETED_COL[name]
        both = (before.table(name).select(F.lit(False).alias("_after"), deleted)
                .unionByName(after.table(name).select(F.lit(True).alias("_after"), deleted)))
        live = F.col(deleted).isNull()
        row = both.agg(F.lit(name).alias("table_name"),
                       F.count(F.when(~F.col("_after"), F.lit(1))).alias("rows_before"),
                       F.count(F.when(~F.col("_after") & live, F.lit(1))).alias("live_before"),
                       F.count(F.when(F.col("_after"), F.lit(1))).alias("rows_after"),
                       F.count(F.when(F.col("_after") & live, F.lit(1))).alias("live_after"))
        parts = row if parts is None else parts.unionByName(row)
    return parts
