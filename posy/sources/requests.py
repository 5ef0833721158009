"""The raw request log parsed into typed change requests.

``shop_requests`` holds every change request as posted: route, the user id
from the login token, and the JSON body as text.  A request may be delivered
twice (identical rows) and may arrive late, so every job reads the log through
:func:`parsed_requests`, which keeps each request_id once, parses the body a
single time into Spark's VARIANT type, and decides validity with the route's
rule.  Route jobs then pick typed fields with ``try_variant_get``, which reads a
number or numeric text alike and yields null for anything else.

Validity, per route (a field is absent when missing, null or the empty string):

=============================  ==================================================
/add_cart                      id_bflower, user_id, and amount a number (or
                               numeric text) other than 0
/update_detail_cart            id
/del_detail_cart               bill_detail_id
/payment_insert_bill,          user_id, and cart: text holding a non-empty JSON
/payment_insert_preorderbill   array
/register                      email not blank after trimming
/update_billPayment            flowerData.id
/del_bflower_admin             id_bflower
/del_img_flower_admin          id_img_bflower
/del_billdetail_bflower_admin  id_bill_detail_flower
=============================  ==================================================

The body must be a JSON object; other routes are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posy.functions.columns import is_number, present, strip

ROUTES = [
    "/add_cart", "/update_detail_cart", "/del_detail_cart", "/payment_insert_bill",
    "/payment_insert_preorderbill", "/register", "/update_billPayment", "/del_bflower_admin",
    "/del_img_flower_admin", "/del_billdetail_bflower_admin",
]


def field(path: str, type_: str = "string") -> Column:
    """A body field by JSON path, as ``type_`` (null if absent or not convertible)."""
    return F.expr(f"try_variant_get(v, '{path}', '{type_}')")


def cart_items(path: str = "$.cart") -> Column:
    """The cart posted as JSON text inside the body, as an array of VARIANT items."""
    return F.expr(f"try_variant_get(try_parse_json(try_variant_get(v, '{path}', 'string')), '$', "
                  f"'array<variant>')")


def _route_rules() -> list[tuple[str, Column]]:
    cart = cart_items()
    return [
        ("/add_cart", present(field("$.id_bflower")) & present(field("$.user_id"))
         & is_number(field("$.amount")) & (field("$.amount", "double") != 0)),
        ("/update_detail_cart", present(field("$.id"))),
        ("/del_detail_cart", present(field("$.bill_detail_id"))),
        ("/payment_insert_bill", present(field("$.user_id")) & (F.coalesce(F.size(cart), F.lit(0)) > 0)),
        ("/payment_insert_preorderbill", present(field("$.user_id"))
         & (F.coalesce(F.size(cart), F.lit(0)) > 0)),
        ("/register", F.coalesce(strip(field("$.email")), F.lit("")) != ""),
        ("/update_billPayment", present(field("$.flowerData.id"))),
        ("/del_bflower_admin", present(field("$.id_bflower"))),
        ("/del_img_flower_admin", present(field("$.id_img_bflower"))),
        ("/del_billdetail_bflower_admin", present(field("$.id_bill_detail_flower"))),
    ]


def parsed_requests(shop_requests: DataFrame) -> DataFrame:
    """Each request once, with its body as VARIANT ``v``, ``is_valid`` and ``reason``.

    Columns: request_id, received_at, route, user_id, body, v, is_valid, reason
    (null when valid).  Copies share request_id and are identical, so a plain
    ``distinct`` keeps one: a hash aggregate with no buffer whose map-side part
    collapses copies before the shuffle, however many there are.  The body is
    parsed after that.
    """
    return parsed_requests_from_once(shop_requests.distinct())


def with_body(once: DataFrame) -> DataFrame:
    """``once`` with the parsed ``body`` as VARIANT ``v``, and whether it ``is_object``.

    The body is parsed once per request: ``v`` comes out of a one-element generator, so a
    later filter on validity cannot substitute the parse into its condition and parse the
    body again for every field it reads.
    """
    return once.select("*", F.explode(F.array(F.try_parse_json("body"))).alias("v")).withColumn(
        "is_object", F.col("v").isNotNull() & F.coalesce(
            F.ltrim(F.col("body"), F.lit(" \t\r\n")).startswith("{"), F.lit(False)))


def parsed_requests_from_once(once: DataFrame) -> DataFrame:
    """:func:`parsed_requests` for a log already holding each request once (e.g. a stream)."""
    parsed = with_body(once)
    rule = F.lit(None).cast("boolean")
    for route, ok in reversed(_route_rules()):
        rule = F.when(F.col("route") == route, F.coalesce(ok, F.lit(False))).otherwise(rule)
    # The rule is evaluated once into its own column; the reason reads it twice.
    parsed = parsed.withColumn("_rule", F.when(F.col("is_object"), rule))
    reason = (F.when(F.col("v").isNull(), F.lit("body is not valid JSON"))
              .when(~F.col("is_object"), F.lit("body is not a JSON object"))
              .when(F.col("_rule").isNull(), F.lit("unknown route"))
              .when(~F.col("_rule"), F.lit("required field missing or invalid")))
    return (parsed.withColumn("reason", reason)
            .withColumn("is_valid", F.col("reason").isNull())
            .select("request_id", "received_at", "route", "user_id", "body", "v", "is_valid", "reason"))


def also_required(parsed: DataFrame, ok: Column, reason: str) -> DataFrame:
    """``parsed`` requests, of which valid ones without ``ok`` become invalid for ``reason``."""
    fails = F.col("is_valid") & ~F.coalesce(ok, F.lit(False))
    return (parsed.withColumn("reason", F.when(fails, F.lit(reason)).otherwise(F.col("reason")))
            .withColumn("is_valid", F.col("reason").isNull()))


def valid_requests(shop_requests: DataFrame, route: str) -> DataFrame:
    """Valid requests of one route, each once (body in ``v``)."""
    return parsed_requests(shop_requests.where(F.col("route") == route)).where(F.col("is_valid"))


# Typed columns of each route, as written to the per-route request tables.
_TYPED = {
    "/add_cart": lambda: [field("$.user_id").alias("body_user_id"), field("$.id_bflower").alias("id_bflower"),
                          field("$.amount", "decimal(38,6)").alias("amount"),
                          field("$.price", "decimal(38,6)").alias("price"), field("$.txt_send").alias("txt_send")],
    "/update_detail_cart": lambda: [field("$.id").alias("id_detail_flower"),
                                    field("$.amount", "decimal(38,6)").alias("amount"),
                                    field("$.txt_send_flower").alias("txt_send_flower")],
    "/del_detail_cart": lambda: [field("$.bill_detail_id").alias("id_detail_flower")],
    "/payment_insert_bill": lambda: [field("$.user_id").alias("body_user_id"),
                                     F.to_json(cart_items()).alias("cart"),
                                     field("$.recieve").alias("recieve"), field("$.Address").alias("address")],
    "/payment_insert_preorderbill": lambda: [field("$.user_id").alias("body_user_id"),
                                             F.to_json(cart_items()).alias("cart"),
                                             field("$.recieve").alias("recieve"),
                                             field("$.Address").alias("address")],
    "/register": lambda: [field("$.email").alias("email"), field("$.fname").alias("fname"),
                          field("$.lname").alias("lname"), field("$.tel").alias("tel")],
    "/update_billPayment": lambda: [field("$.choose", "int").alias("choose"),
                                    field("$.flowerData.id").alias("id_bill_flower"),
                                    field("$.flowerData.total_payment", "decimal(38,6)").alias("total_payment"),
                                    field("$.flowerData.send_state", "int").alias("send_state"),
                                    field("$.flowerData.comment").alias("comment")],
    "/del_bflower_admin": lambda: [field("$.id_bflower").alias("id_bflower")],
    "/del_img_flower_admin": lambda: [field("$.id_img_bflower").alias("id_image")],
    "/del_billdetail_bflower_admin": lambda: [field("$.id_bill_detail_flower").alias("id_detail_flower")],
}


def route_table_name(route: str) -> str:
    """File-system friendly name of a route's request table."""
    return route.strip("/").lower()


def typed_requests(parsed: DataFrame) -> dict[str, DataFrame]:
    """One typed table of valid requests per route, from :func:`parsed_requests` output."""
    valid = parsed.where(F.col("is_valid"))
    return {route_table_name(route): valid.where(F.col("route") == route)
            .select("request_id", "received_at", "user_id", *cols())
            for route, cols in _TYPED.items()}


def quarantined_requests(parsed: DataFrame) -> DataFrame:
    """Invalid requests with the reason they were set aside."""
    return parsed.where(~F.col("is_valid")).select("request_id", "received_at", "route", "user_id", "body",
                                                   "reason")


# The same intake stated in SQL for DuckDB: each request once, its body as JSON
# when it is a JSON object, and the route's validity rule.  Job statements that
# read the request log start with ``WITH`` + this text.
PARSED_REQUESTS_SQL_CTE = r"""
req_once AS (SELECT DISTINCT * FROM shop_requests),
req_json AS (
  SELECT request_id, received_at, route, user_id,
         CASE WHEN json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
              THEN TRY_CAST(body AS JSON) END AS j
  FROM req_once),
req AS (
  SELECT *, COALESCE(j IS NOT NULL AND CASE route
    WHEN '/add_cart' THEN COALESCE(j->>'id_bflower', '') <> '' AND COALESCE(j->>'user_id', '') <> ''
                          AND TRY_CAST(trim(j->>'amount') AS DECIMAL(38,6)) <> 0
    WHEN '/update_detail_cart' THEN COALESCE(j->>'id', '') <> ''
    WHEN '/del_detail_cart' THEN COALESCE(j->>'bill_detail_id', '') <> ''
    WHEN '/payment_insert_bill' THEN COALESCE(j->>'user_id', '') <> ''
         AND json_type(TRY_CAST(j->>'cart' AS JSON)) = 'ARRAY' AND json_array_length(TRY_CAST(j->>'cart' AS JSON)) > 0
    WHEN '/payment_insert_preorderbill' THEN COALESCE(j->>'user_id', '') <> ''
         AND json_type(TRY_CAST(j->>'cart' AS JSON)) = 'ARRAY' AND json_array_length(TRY_CAST(j->>'cart' AS JSON)) > 0
    WHEN '/register' THEN COALESCE(regexp_replace(j->>'email', '^\s+|\s+$', '', 'g'), '') <> ''
    WHEN '/update_billPayment' THEN COALESCE(j->'flowerData'->>'id', '') <> ''
    WHEN '/del_bflower_admin' THEN COALESCE(j->>'id_bflower', '') <> ''
    WHEN '/del_img_flower_admin' THEN COALESCE(j->>'id_img_bflower', '') <> ''
    WHEN '/del_billdetail_bflower_admin' THEN COALESCE(j->>'id_bill_detail_flower', '') <> ''
    ELSE FALSE END, FALSE) AS is_valid
  FROM req_json)
"""
