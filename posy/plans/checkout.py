"""Checkout: turn posted carts into paid orders.

A catalog checkout creates an address row, a paid bill carrying the cart's
total, moves cart lines the customer already had (item ``choose`` "2": the
item names an existing line) to the new bill, and inserts the other items as
new lines.  A pre-order checkout creates an address, a bill, and per item one
custom bundle plus one line naming it.

Cart items stay inside their request row as an array until they are exploded
for the line tables, so per-request figures need no shuffle.  New ids are
derived from the request id and item position, so a recomputed task produces
the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.functions.columns import whole_number
from posy.operators.changes import conform, insert_rows, stable_id
from posy.plans.intake import cart_total, payable_checkouts, rejected_checkouts
from posy.sources.requests import PARSED_REQUESTS_SQL_CTE
from posy.sources.tables import ShopTables


def _item(path: str, type_: str = "string") -> F.Column:
    return F.expr(f"try_variant_get(item, '{path}', '{type_}')")


def _is_move(item_col: str = "item") -> F.Column:
    """Item chosen as "2" exactly (a JSON string), naming an existing cart line."""
    return F.expr(f"to_json(variant_get({item_col}, '$.choose')) = '\"2\"'").eqNullSafe(True)


def _address_rows(reqs: DataFrame) -> DataFrame:
    """One delivery address per request from the first recieve and Address entries."""
    def first(col: str, path: str) -> F.Column:
        return F.expr(f"try_variant_get(try_parse_json({col}), '$[0].{path}', 'string')")
    return reqs.select(
        stable_id(F.lit("address"), "request_id").alias("id_send_flowers"),
        first("recieve", "fname").alias("fname"), first("recieve", "lname").alias("lname"),
        first("recieve", "tel").alias("tel"), first("recieve", "txt_address").alias("txt_address"),
        first("recieve", "street").alias("street"), first("address", "district").alias("district"),
        first("address", "subdistrict").alias("subdistrict"), first("address", "province").alias("province"),
        first("recieve", "zip").alias("zip_code"))


def _bill_rows(reqs: DataFrame) -> DataFrame:
    return reqs.select(
        stable_id(F.lit("bill"), "request_id").alias("id_bill_flower"),
        F.concat(F.lit("ORD"), F.unix_millis(F.col("received_at").cast("timestamp")).cast("string"))
        .alias("txt_id_order"),
        F.col("body_user_id").alias("user_customers_id"), F.lit(1).alias("status"),
        F.lit(0).alias("status_send"), cart_total().try_cast("decimal(18,2)").alias("total_payment"),
        stable_id(F.lit("address"), "request_id").alias("send_flowers_id"),
        F.col("received_at").alias("create_up"))


@dataclass
class CheckoutResult:
    """New table versions; lines that were there before (``old_lines``) and created ones (``new_lines``) also apart."""

    summary: DataFrame
    send_flowers: DataFrame
    bill_flower: DataFrame
    old_lines: DataFrame
    new_lines: DataFrame
    detail_flowers: DataFrame | None = None
    quarantine: DataFrame | None = None

    @property
    def bill_detail_flower(self) -> DataFrame:
        return self.old_lines.unionByName(self.new_lines)


def _moves(reqs: DataFrame) -> DataFrame:
    """Cart lines that checkouts name, each with the request that takes it along."""
    return (reqs.select("request_id", "received_at", F.explode("items").alias("item")).where(_is_move())
            .select("request_id", "received_at", _item("$.id_product").alias("line_id")))


def cart_line_moves(t: ShopTables) -> DataFrame:
    """``request_id, received_at, line_id`` of every cart line that a catalog checkout takes along."""
    return _moves(payable_checkouts(t, "/payment_insert_bill"))


def apply_checkout_products(spark: SparkSession, tables, keep=None) -> CheckoutResult:
    """Apply every valid catalog checkout request of the log."""
    t = ShopTables.of(spark, tables)
    reqs = payable_checkouts(t, "/payment_insert_bill")
    if keep is not None:
        reqs = keep(reqs)
    items = reqs.select("request_id", F.posexplode("items").alias("pos", "item"))
    moves = _moves(reqs)
    line_ids = t.bill_detail_flower.select(F.col("id_detail_flower").alias("_line"))
    moved = moves.join(line_ids, moves["line_id"] == line_ids["_line"], "left_semi")
    moved_per_req = moved.groupBy("request_id").agg(F.count(F.lit(1)).alias("moved_lines"))
    summary = (reqs.select("request_id", F.col("body_user_id").alias("user_id"),
                           F.size("items").cast("bigint").alias("items"),
                           cart_total().alias("total_payment"),
                           F.expr("size(filter(items, x -> coalesce(to_json(variant_get(x, '$.choose')) "
                                  "<> '\"2\"', true)))").cast("bigint").alias("inserted_lines"))
               .join(moved_per_req, "request_id", "left")
               .select("request_id", "user_id", "items", "total_payment",
                       F.coalesce(F.col("moved_lines"), F.lit(0)).cast("bigint").alias("moved_lines"),
                       "inserted_lines"))

    new_lines = (items.where(~_is_move()).select(
        stable_id(F.lit("line"), "request_id", "pos").alias("id_detail_flower"),
        stable_id(F.lit("bill"), "request_id").alias("bill_id_flower"),
        _item("$.id_product").alias("id_bflower"), whole_number(_item("$.amount")).alias("amount"),
        _item("$.price", "decimal(18,2)").alias("price"), _item("$.txt_send").alias("txt_send_flower")))
    # A line moved by several requests goes to the bill of the latest one.
    move_to = (moves.groupBy("line_id").agg(F.max_by("request_id", F.struct("received_at", "request_id"))
                                       .alias("request_id"))
               .select(F.col("line_id").alias("_moved"),
                       stable_id(F.lit("bill"), "request_id").alias("_new_bill")))
    old = t.bill_detail_flower
    rewired = (old.join(move_to, old["id_detail_flower"] == move_to["_moved"], "left")
               .select(*[F.coalesce(F.col("_new_bill"), F.col(c)).alias(c) if c == "bill_id_flower"
                         else F.col(c) for c in old.columns]))
    return CheckoutResult(
        summary=summary,
        send_flowers=insert_rows(t.send_flowers, _address_rows(reqs)),
        bill_flower=insert_rows(t.bill_flower, _bill_rows(reqs)),
        old_lines=rewired,
        new_lines=conform(new_lines, t.bill_detail_flower),
        quarantine=rejected_checkouts(t, "/payment_insert_bill"))


def checkout_products(spark: SparkSession, tables) -> DataFrame:
    """Per catalog checkout request: items, total, lines moved from the cart and lines inserted."""
    return apply_checkout_products(spark, tables).summary


def apply_checkout_custom(spark: SparkSession, tables, keep=None) -> CheckoutResult:
    """Apply every valid pre-order checkout: address, bill, one bundle and one line per item."""
    t = ShopTables.of(spark, tables)
    reqs = payable_checkouts(t, "/payment_insert_preorderbill")
    if keep is not None:
        reqs = keep(reqs)
    items = reqs.select("request_id", "received_at", F.posexplode("items").alias("pos", "item"))
    bundle_id = stable_id(F.lit("bundle"), "request_id", "pos")
    bundles = items.select(bundle_id.alias("id_df"), _item("$.id_product", "bigint").alias("flower_id"),
                           _item("$.id_paper", "bigint").alias("paper_id"),
                           _item("$.id_pm", "bigint").alias("pm_id"),
                           _item("$.id_ribbon", "bigint").alias("acc_id"), F.col("received_at").alias("create_up"))
    lines = items.select(stable_id(F.lit("line"), "request_id", "pos").alias("id_detail_flower"),
                         stable_id(F.lit("bill"), "request_id").alias("bill_id_flower"),
                         bundle_id.alias("id_create_bflower"), whole_number(_item("$.amount")).alias("amount"),
                         _item("$.price", "decimal(18,2)").alias("price"),
                         _item("$.txt_send").alias("txt_send_flower"))
    summary = reqs.select("request_id", F.col("body_user_id").alias("user_id"),
                          F.size("items").cast("bigint").alias("items"),
                          F.size("items").cast("bigint").alias("bundles"),
                          cart_total().alias("total_payment"))
    return CheckoutResult(
        summary=summary,
        send_flowers=insert_rows(t.send_flowers, _address_rows(reqs)),
        bill_flower=insert_rows(t.bill_flower, _bill_rows(reqs)),
        old_lines=t.bill_detail_flower,
        new_lines=conform(lines, t.bill_detail_flower),
        detail_flowers=insert_rows(t.detail_flowers, bundles),
        quarantine=rejected_checkouts(t, "/payment_insert_preorderbill"))


def checkout_custom(spark: SparkSession, tables) -> DataFrame:
    """Per pre-order checkout request: items, bundles created and the total."""
    return apply_checkout_custom(spark, tables).summary


_CART_ITEMS_SQL = PARSED_REQUESTS_SQL_CTE + """,
c AS (SELECT request_id, route, j->>'user_id' AS user_id, TRY_CAST(j->>'cart' AS JSON) AS cart FROM req WHERE is_valid),
i AS (SELECT request_id, unnest(from_json(cart, '["json"]')) AS it FROM c),
v AS (SELECT request_id,
             TRY_CAST(trim(it->>'price') AS DECIMAL(20,6)) * TRY_CAST(trim(it->>'amount') AS DECIMAL(20,6)) AS x,
             (json_type(it->'choose') = 'VARCHAR' AND it->>'choose' = '2') IS TRUE AS is_move,
             it->>'id_product' AS id_product
      FROM i),
s AS (SELECT request_id, CASE WHEN COUNT(*) = COUNT(x) THEN SUM(x) END AS total,
             COUNT(*) FILTER (WHERE NOT is_move) AS inserted,
             COUNT(*) FILTER (WHERE is_move AND id_product IN (SELECT id_detail_flower FROM bill_detail_flower)) AS moved
      FROM v GROUP BY request_id)
"""

CHECKOUT_PRODUCTS_SQL = "WITH " + _CART_ITEMS_SQL + """
SELECT c.request_id, c.user_id, CAST(json_array_length(c.cart) AS BIGINT) AS items,
       CAST(s.total AS DECIMAL(38,2)) AS total_payment, CAST(s.moved AS BIGINT) AS moved_lines,
       CAST(s.inserted AS BIGINT) AS inserted_lines
FROM c JOIN s ON s.request_id = c.request_id WHERE c.route = '/payment_insert_bill'
"""

CHECKOUT_CUSTOM_SQL = "WITH " + _CART_ITEMS_SQL + """
SELECT c.request_id, c.user_id, CAST(json_array_length(c.cart) AS BIGINT) AS items,
       CAST(json_array_length(c.cart) AS BIGINT) AS bundles, CAST(s.total AS DECIMAL(38,2)) AS total_payment
FROM c JOIN s ON s.request_id = c.request_id WHERE c.route = '/payment_insert_preorderbill'
"""
