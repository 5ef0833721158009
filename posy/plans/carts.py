"""Cart changes from the request log: add to cart, edit a line, delete a line.

The shop applies one request at a time.  Here a whole batch is applied at
once; requests are reduced per target key first, so the result equals applying
them one by one in received order (received_at, then request_id).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.functions.columns import MAX_INT, as_int, whole_number
from posy.operators.changes import insert_rows, last_per_key, stable_id, update_by_key
from posy.operators.lines import distinct_lines
from posy.sources.requests import (PARSED_REQUESTS_SQL_CTE, also_required, field, parsed_requests_from_once,
                                   quarantined_requests, valid_requests)
from posy.sources.tables import ShopTables

CART_ADD_COLUMNS = ["user_id", "id_bflower", "amount", "price", "txt_send_flower", "created_bill"]


def parsed_cart_adds(once: DataFrame) -> DataFrame:
    """/add_cart requests of a log that holds each once; an amount that no line can hold makes one invalid."""
    return also_required(parsed_requests_from_once(once.where(F.col("route") == "/add_cart")),
                         F.abs(field("$.amount", "decimal(38,6)")) <= MAX_INT, "amount out of range")


def add_cart_requests(shop_requests: DataFrame) -> DataFrame:
    """Valid /add_cart requests, once each, typed: key, amount, price, text, order."""
    return typed_cart_adds(parsed_cart_adds(shop_requests.distinct()))


def typed_cart_adds(parsed: DataFrame) -> DataFrame:
    """The valid ones of ``parsed_cart_adds`` with their fields."""
    parsed = parsed.where(F.col("is_valid"))
    return parsed.select("request_id", "received_at",
                         field("$.user_id").alias("cart_user"), field("$.id_bflower").alias("id_bflower"),
                         field("$.amount", "decimal(38,6)").alias("amount"),
                         field("$.price", "decimal(18,2)").alias("price"),
                         field("$.txt_send").alias("txt_send"))


def cart_key_totals(requests: DataFrame) -> DataFrame:
    """Per (user, product): summed amount and price/text of the earliest request.

    Columns: cart_user, id_bflower, add_amount, first_price, first_txt,
    first_received_at, first_request_id.  A mergeable aggregate, so the stream form keeps it as
    running state.
    """
    first = F.min_by(F.struct("price", "txt_send", "received_at", "request_id"), F.struct("received_at", "request_id"))
    return (requests.groupBy("cart_user", "id_bflower")
            .agg(F.sum("amount").alias("add_amount"), first.alias("_first"))
            .select("cart_user", "id_bflower", "add_amount", F.col("_first.price").alias("first_price"),
                    F.col("_first.txt_send").alias("first_txt"),
                    F.col("_first.received_at").alias("first_received_at"),
                    F.col("_first.request_id").alias("first_request_id")))


def open_bill_per_user(bill_flower: DataFrame) -> DataFrame:
    """Each user's open cart bill (status 0): earliest create_up, then smallest id."""
    return (bill_flower.where(F.col("status") == 0)
            .groupBy("user_customers_id")
            .agg(F.min_by("id_bill_flower", F.struct("create_up", "id_bill_flower")).alias("open_bill")))


@dataclass
class CartAddResult:
    summary: DataFrame
    bill_flower: DataFrame
    bill_detail_flower: DataFrame
    quarantine: DataFrame | None = None


def open_cart_lines(t: ShopTables, open_bills: DataFrame) -> DataFrame:
    """Lines (as stored, copies included) of the users' open bills."""
    ids = open_bills.select(F.col("open_bill").alias("_ob"))
    lines = t.bill_detail_flower
    return lines.join(ids, lines["bill_id_flower"] == ids["_ob"], "left_semi")


def apply_cart_totals(t: ShopTables, totals: DataFrame, batch: str = "cart", open_bills: DataFrame | None = None,
                      cart_lines: DataFrame | None = None, keep=None) -> CartAddResult:
    """Apply per-key add-to-cart totals to the open carts.

    An existing line of the product in the user's open bill (deleted ones
    included) ends with the amount of its smallest-id match plus the added
    amount and keeps its price and text; otherwise a new line is inserted with
    the first request's price and text.  A user without an open bill gets one.
    A caller applying many batches to one starting state (the stream) passes
    the open bills and their lines, computed once.  ``keep`` (e.g. persist)
    is applied to the per-key result that all three outputs are built from.
    """
    open_bills = open_bills if open_bills is not None else open_bill_per_user(t.bill_flower)
    keys = totals.join(open_bills.withColumnRenamed("user_customers_id", "_u"),
                       totals["cart_user"] == F.col("_u"), "left").drop("_u")
    # New ids come from the requests that cause them, so later batches never repeat one.
    opening = (keys.where(F.col("open_bill").isNull()).groupBy(F.col("cart_user").alias("_opener"))
               .agg(F.min("first_request_id").alias("_opening_request")))
    keys = (keys.join(opening, keys["cart_user"] == opening["_opener"], "left").drop("_opener")
            .withColumn("created_bill", F.col("open_bill").isNull())
            .withColumn("bill_id", F.coalesce(F.col("open_bill"), stable_id(F.lit(batch), F.lit("bill"),
                                                                              "_opening_request"))))
    # Only lines of the batch's (bill, product) pairs can match: semi-join first,
    # then de-duplicate and pick the smallest-id line of each pair.
    wanted = keys.select(F.col("bill_id").alias("_wb"), F.col("id_bflower").alias("_wp"))
    raw = cart_lines if cart_lines is not None else t.bill_detail_flower
    cand = raw.join(wanted, (raw["bill_id_flower"] == wanted["_wb"]) & (raw["id_bflower"] == wanted["_wp"]),
                    "left_semi")
    lines = distinct_lines(cand, ["bill_id_flower", "id_bflower", "amount", "price", "txt_send_flower"])
    match = (lines.groupBy("bill_id_flower", "id_bflower")
             .agg(F.min_by(F.struct("amount", "price", "txt_send_flower"), F.col("id_detail_flower"))
                  .alias("_m"))
             .withColumnRenamed("bill_id_flower", "_mb").withColumnRenamed("id_bflower", "_mp"))
    rows = keys.join(match, (keys["bill_id"] == match["_mb"]) & (keys["id_bflower"] == match["_mp"]), "left")
    matched = F.col("_mb").isNotNull()
    rows = rows.select(
        F.col("cart_user").alias("user_id"), "id_bflower", "bill_id", "created_bill", matched.alias("matched"),
        as_int(F.when(matched, F.col("_m.amount") + F.col("add_amount")).otherwise(F.col("add_amount")))
        .alias("amount"),
        F.when(matched, F.col("_m.price")).otherwise(F.col("first_price")).cast("decimal(18,2)").alias("price"),
        F.when(matched, F.col("_m.txt_send_flower")).otherwise(F.col("first_txt")).alias("txt_send_flower"),
        "first_received_at", "first_request_id")
    if keep is not None:
        rows = keep(rows)

    new_bills = (rows.where("created_bill").groupBy("user_id", "bill_id")
                 .agg(F.min("first_received_at").alias("create_up"))
                 .select(F.col("bill_id").alias("id_bill_flower"),
                         F.concat(F.lit("ORD"), F.unix_millis(F.col("create_up").cast("timestamp"))
                                  .cast("string")).alias("txt_id_order"),
                         F.col("user_id").alias("user_customers_id"), F.lit(0).alias("status"), "create_up"))
    bill_flower = insert_rows(t.bill_flower, new_bills)

    updates = rows.where("matched").select(F.col("bill_id").alias("_b"), F.col("id_bflower").alias("_p"),
                                            F.col("amount").alias("_new_amount"))
    old = t.bill_detail_flower
    joined = old.join(updates, (old["bill_id_flower"] == updates["_b"]) & (old["id_bflower"] == updates["_p"]),
                      "left")
    kept = joined.select(*[F.coalesce(F.col("_new_amount"), F.col("amount")).alias("amount") if c == "amount"
                           else F.col(c) for c in old.columns])
    inserted = rows.where(~F.col("matched")).select(
        stable_id(F.lit(batch), F.lit("line"), "first_request_id").alias("id_detail_flower"),
        F.col("bill_id").alias("bill_id_flower"), "id_bflower", "amount", "price", "txt_send_flower")
    return CartAddResult(
        summary=rows.select(*CART_ADD_COLUMNS),
        bill_flower=bill_flower,
        bill_detail_flower=insert_rows(kept, inserted))


def apply_cart_adds(spark: SparkSession, tables, batch: str = "cart", keep=None) -> CartAddResult:
    """Apply every valid add-to-cart request of the log to the open carts."""
    t = ShopTables.of(spark, tables)
    result = apply_cart_totals(t, cart_key_totals(add_cart_requests(t.shop_requests)), batch, keep=keep)
    return replace(result, quarantine=quarantined_requests(parsed_cart_adds(t.shop_requests.distinct())))


def cart_add_batch(spark: SparkSession, tables) -> DataFrame:
    """One row per (user, product) with valid add-to-cart requests: the line's final state."""
    return apply_cart_adds(spark, tables).summary


def cart_line_edits(shop_requests: DataFrame) -> DataFrame:
    """Valid /update_detail_cart requests with a whole-number amount."""
    return (valid_requests(shop_requests, "/update_detail_cart")
            .select("request_id", "received_at", field("$.id").alias("id_detail_flower"),
                    whole_number(field("$.amount")).alias("amount"), field("$.txt_send_flower").alias("txt_send_flower"))
            .where(F.col("amount").isNotNull()))


def dropped_cart_lines(shop_requests: DataFrame) -> DataFrame:
    """``request_id, received_at, line_id`` of valid /del_detail_cart requests."""
    return valid_requests(shop_requests, "/del_detail_cart").select(
        "request_id", "received_at", field("$.bill_detail_id").alias("line_id"))


def cart_line_updates(spark: SparkSession, tables) -> DataFrame:
    """Customers' cart line edits: per existing line, the last edit's amount and card text."""
    return apply_cart_line_updates(spark, tables)[0]


def apply_cart_line_updates(spark: SparkSession, tables) -> tuple[DataFrame, DataFrame]:
    """(changed lines, new bill_detail_flower) from the valid /update_detail_cart requests.

    Requests without a whole-number amount are ignored; the last request per
    line by received_at then request_id wins; the line's deletion is not tested.
    """
    t = ShopTables.of(spark, tables)
    last = last_per_key(cart_line_edits(t.shop_requests), ["id_detail_flower"], ["received_at", "request_id"])
    # Lines meet the few edited ids first; copies are removed from what is left.
    changed = (t.bill_detail_flower.select("id_detail_flower", "bill_id_flower").join(last, "id_detail_flower")
               .select("id_detail_flower", "bill_id_flower", "amount", "txt_send_flower", "request_id").distinct())
    new_lines = update_by_key(t.bill_detail_flower, "id_detail_flower", last, ["amount", "txt_send_flower"])
    return changed, new_lines


def apply_cart_line_deletes(spark: SparkSession, tables) -> tuple[DataFrame, DataFrame]:
    """(removed lines, remaining bill_detail_flower) from the valid /del_detail_cart requests."""
    t = ShopTables.of(spark, tables)
    ids = dropped_cart_lines(t.shop_requests).select(F.col("line_id").alias("_id")).distinct()
    lines = t.bill_detail_flower
    removed = (lines.select("id_detail_flower", "bill_id_flower", "id_bflower", "amount")
               .join(ids, F.col("id_detail_flower") == ids["_id"], "left_semi").distinct())
    remaining = lines.join(ids, lines["id_detail_flower"] == ids["_id"], "left_anti")
    return removed, remaining


def cart_line_deletes(spark: SparkSession, tables) -> DataFrame:
    """Cart lines removed because a customer deleted them (one row per removed line id)."""
    return apply_cart_line_deletes(spark, tables)[0]



CART_ADD_BATCH_SQL = "WITH " + PARSED_REQUESTS_SQL_CTE + """,
a AS (SELECT request_id, received_at, j->>'user_id' AS cart_user, j->>'id_bflower' AS id_bflower,
             TRY_CAST(trim(j->>'amount') AS DECIMAL(38,6)) AS amount, TRY_CAST(trim(j->>'price') AS DECIMAL(18,2)) AS price,
             j->>'txt_send' AS txt
      FROM req WHERE route = '/add_cart' AND is_valid),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY cart_user, id_bflower ORDER BY received_at, request_id) AS rn,
             SUM(amount) OVER (PARTITION BY cart_user, id_bflower) AS add_amount FROM a),
k AS (SELECT cart_user, id_bflower, add_amount, price AS first_price, txt AS first_txt FROM f WHERE rn = 1),
ob AS (SELECT user_customers_id, id_bill_flower AS open_bill FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY user_customers_id ORDER BY create_up, id_bill_flower) AS rn
         FROM bill_flower WHERE status = 0) WHERE rn = 1),
d AS (SELECT DISTINCT * FROM bill_detail_flower WHERE bill_id_flower IS NOT NULL AND id_bflower IS NOT NULL),
m AS (SELECT bill_id_flower, id_bflower, amount, price, txt_send_flower FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY bill_id_flower, id_bflower ORDER BY id_detail_flower) AS rn FROM d)
      WHERE rn = 1)
SELECT k.cart_user AS user_id, k.id_bflower,
       CAST(CASE WHEN m.bill_id_flower IS NOT NULL THEN m.amount + k.add_amount ELSE k.add_amount END AS INTEGER) AS amount,
       CASE WHEN m.bill_id_flower IS NOT NULL THEN m.price ELSE k.first_price END AS price,
       CASE WHEN m.bill_id_flower IS NOT NULL THEN m.txt_send_flower ELSE k.first_txt END AS txt_send_flower,
       ob.open_bill IS NULL AS created_bill
FROM k LEFT JOIN ob ON ob.user_customers_id = k.cart_user
LEFT JOIN m ON m.bill_id_flower = ob.open_bill AND m.id_bflower = k.id_bflower
"""

CART_LINE_UPDATES_SQL = "WITH " + PARSED_REQUESTS_SQL_CTE + """,
u AS (SELECT request_id, received_at, j->>'id' AS id_detail_flower,
             TRY_CAST(trim(j->>'amount') AS DECIMAL(38,6)) AS amt, j->>'txt_send_flower' AS txt_send_flower
      FROM req WHERE route = '/update_detail_cart' AND is_valid),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_detail_flower ORDER BY received_at DESC, request_id DESC) AS rn
      FROM u WHERE amt IS NOT NULL AND amt = floor(amt)),
d AS (SELECT DISTINCT id_detail_flower, bill_id_flower FROM bill_detail_flower)
SELECT d.id_detail_flower, d.bill_id_flower, CAST(w.amt AS INTEGER) AS amount, w.txt_send_flower, w.request_id
FROM w JOIN d ON d.id_detail_flower = w.id_detail_flower WHERE w.rn = 1
"""

CART_LINE_DELETES_SQL = "WITH " + PARSED_REQUESTS_SQL_CTE + """,
x AS (SELECT DISTINCT j->>'bill_detail_id' AS id FROM req WHERE route = '/del_detail_cart' AND is_valid)
SELECT DISTINCT id_detail_flower, bill_id_flower, id_bflower, amount FROM bill_detail_flower
WHERE id_detail_flower IN (SELECT id FROM x)
"""
