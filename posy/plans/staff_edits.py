"""Staff edits of orders and products, applied from the log of posted admin forms.

Each form writes certain columns of certain rows.  An absent form field (missing, null or
the empty string) writes 0 into a number column and the empty text into any other.  Numbers
may be posted as text; a form with a value that its column cannot hold exactly is set aside
whole, and so is one whose body is unreadable.

A log is applied at once: edits are reduced to the last one of each row and column (or
product) before they meet the tables, which gives what applying them one by one in received
order (``received_at``, then ``request_id``) would.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.functions.columns import exact_number, present
from posy.operators.changes import insert_rows, last_per_key, stable_id
from posy.sources.requests import field, quarantined_requests, with_body
from posy.sources.schema import DELETED_COL, KEY_COL
from posy.sources.tables import ShopTables

_ADDRESS = ["fname", "lname", "nname", "tel", "txt_address", "street", "district", "subdistrict", "province",
            "zip_code", "code_send", "date_send"]

#: Per form: the table written, the form field naming the row, and the columns set.
ORDER_FORMS: dict[str, list[tuple[str, str, list[str]]]] = {
    "/update_billdetail": [("bill_detail_flower", "id", ["price", "txt_send_flower", "amount", "id_bflower"])],
    "/update_bill": [("bill_detail_flower", "id_detail_flower", ["price", "txt_send_flower"]),
                     ("detail_flowers", "id_df", ["flower_id", "paper_id", "pm_id", "acc_id"]),
                     ("bill_flower", "id", ["status_send"]),
                     ("send_flowers", "id_send_flowers", ["code_send"])],
    "/update_sendBill": [("send_flowers", "id_send_flowers", _ADDRESS)],
}
EDITED_TABLES = ["bill_flower", "bill_detail_flower", "detail_flowers", "send_flowers"]

_NUMBERS = {"price": "decimal(18,2)", "amount": "int", "status_send": "int", "flower_id": "bigint", "paper_id": "bigint",
            "pm_id": "bigint", "acc_id": "bigint"}
_POSTED_AS = {"status_send": "send_state", "name_code": "name"}

PRODUCT_NUMBERS = {"price": "decimal(18,2)"} | dict.fromkeys(
    ["typef_id", "scalar_id", "id_style", "chance_id", "id_flower", "paper_id", "paper_m_id", "acc_id"], "bigint")
PRODUCT_TEXTS = ["name_code", "description"]
PRODUCT_COLUMNS = ["name_code", "price", "description", *list(PRODUCT_NUMBERS)[1:]]
PRODUCT_ROUTES = ["/create_BFlower_admin", "/update_bflower", "/update_status_bflower_admin"]


def _posted(form: str, column: str) -> Column:
    return field(f"$.{form}.{_POSTED_AS.get(column, column)}")


def _number(value: Column, type_: str) -> Column:
    """The number to write; null if the column cannot hold what was posted."""
    return F.when(present(value), exact_number(value, type_)).otherwise(F.lit(0).cast(type_))


def _text(value: Column, default: str = "") -> Column:
    return F.when(present(value), value).otherwise(F.lit(default))


def _time_text(value: Column) -> Column:
    """``2025-03-01T09:30:00.000Z`` as ``2025-03-01 09:30:00.000``, the same clock time; other text is null."""
    plain = F.regexp_extract(value, r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3})Z$", 1)
    return F.when(plain.try_cast("timestamp_ntz").isNotNull(), F.translate(plain, "T", " "))


def _readable(edits: DataFrame, routes: list[str]) -> DataFrame:
    """Each edit of ``routes`` once, with its body ``v`` and a ``reason`` where that is no JSON object."""
    return (with_body(edits.where(F.col("route").isin(routes)).distinct())
            .withColumn("reason", F.when(~F.col("is_object"), F.lit("body is not a JSON object"))))


def _judged(edits: DataFrame, ok: Column, reason: str) -> DataFrame:
    bad = F.col("reason").isNull() & ~F.coalesce(ok, F.lit(False))
    return (edits.withColumn("reason", F.when(bad, F.lit(reason)).otherwise(F.col("reason")))
            .withColumn("is_valid", F.col("reason").isNull()))


@dataclass
class StaffEdits:
    summary: DataFrame
    tables: dict[str, DataFrame]
    quarantine: DataFrame


def _order_value(column: str) -> Column:
    value = _posted("flowerData", column)
    if column in _NUMBERS:
        return _number(value, _NUMBERS[column]).cast("string")
    if column == "date_send":
        return _time_text(value)
    return _text(value, "0" if column == "street" else "")


def _order_writes(route: str) -> Column:
    """What a form writes, as an array of (table, row id, column, value as text)."""
    return F.array(*[F.struct(F.lit(table).alias("table_name"), field(f"$.flowerData.{key}").alias("id"),
                              F.lit(column).alias("field"), _order_value(column).alias("value"))
                     for table, key, columns in ORDER_FORMS[route] for column in columns])


def order_forms(t: ShopTables) -> DataFrame:
    """Each posted order form once, with what it ``writes``, ``is_valid`` and the reason if not."""
    writes = reduce(lambda rest, route: F.when(F.col("route") == route, _order_writes(route)).otherwise(rest),
                    ORDER_FORMS, F.lit(None))
    numbers = F.array(*[F.lit(c) for c in _NUMBERS])
    return _judged(_readable(t.staff_edits, list(ORDER_FORMS)).withColumn("writes", writes),
                   ~F.exists("writes", lambda w: w["value"].isNull() & F.array_contains(numbers, w["field"])),
                   "a number does not fit its column")


def order_writes(forms: DataFrame) -> DataFrame:
    """Every column that valid ``order_forms`` write: request_id, received_at, table_name, id, field, value."""
    return forms.where("is_valid").select("request_id", "received_at", F.inline("writes")).where("id IS NOT NULL")


def apply_order_edits(spark: SparkSession, tables, keep=None) -> StaffEdits:
    """Edits of order lines, bundles, bills and addresses; only live rows change.

    ``keep`` (e.g. persist) is applied to the column writes that all outputs are built from.
    """
    t = ShopTables.of(spark, tables)
    edits = order_forms(t)
    each = order_writes(edits)
    last = last_per_key(each, ["table_name", "id", "field"], ["received_at", "request_id"])
    rows = reduce(DataFrame.unionByName, [
        t.table(name).where(F.col(DELETED_COL[name]).isNull())
        .select(F.lit(name).alias("table_name"), F.col(KEY_COL[name]).alias("id")) for name in EDITED_TABLES])
    summary = last.join(rows, ["table_name", "id"], "left_semi").select("table_name", "id", "field", "value", "request_id")
    if keep is not None:
        summary = keep(summary)
    return StaffEdits(summary, {name: _with_values(t.table(name), name, summary) for name in EDITED_TABLES},
                      quarantined_requests(edits))


def _with_values(target: DataFrame, name: str, writes: DataFrame) -> DataFrame:
    """``target`` with the written columns set; a written null differs from a column left alone."""
    columns = {c for forms in ORDER_FORMS.values() for table, _, written in forms if table == name for c in written}
    new = (writes.where(F.col("table_name") == name).groupBy(F.col("id").alias("_id"))
           .agg(*[F.max(F.when(F.col("field") == c, F.struct("value"))).alias(f"_{c}") for c in sorted(columns)]))
    joined = target.join(new, target[KEY_COL[name]] == new["_id"], "left")
    return joined.select(*[
        F.when(F.col(f"_{f.name}").isNotNull(), F.col(f"_{f.name}.value").cast(f.dataType))
        .otherwise(F.col(f.name)).alias(f.name) if f.name in columns else F.col(f.name) for f in target.schema.fields])


def order_edits(spark: SparkSession, tables) -> DataFrame:
    """Every column that staff edits of orders wrote, with its final value and the request it came from."""
    return apply_order_edits(spark, tables).summary


def product_requests(t: ShopTables) -> DataFrame:
    """Each posted product form once: ``id``, the ``form``'s columns, ``status``, ``is_valid`` and the reason if not."""
    shows = F.col("route") == "/update_status_bflower_admin"
    adds = F.col("route") == "/create_BFlower_admin"
    read = _readable(t.staff_edits, PRODUCT_ROUTES).select(
        "*", F.when(shows, field("$.id_b_flower")).when(~adds, field("$.id_bflower")).alias("id"),
        field("$.new_Status").alias("posted_status"),
        F.struct(*[(_number(_posted("bflowerData", c), PRODUCT_NUMBERS[c]) if c in PRODUCT_NUMBERS
                    else _text(_posted("bflowerData", c))).alias(c) for c in PRODUCT_COLUMNS]).alias("form"))
    read = read.withColumn("status", exact_number("posted_status", "int"))
    fits = reduce(Column.__and__, [F.col(f"form.{c}").isNotNull() for c in PRODUCT_NUMBERS])
    return _judged(_judged(read, ~shows | present("posted_status"), "no new status"),
                    F.when(shows, F.col("status").isNotNull()).otherwise(fits), "a number does not fit its column")


def added_products(t: ShopTables, requests: DataFrame | None = None) -> DataFrame:
    """Products that staff added: the new id, the form's columns, and the request."""
    valid = (product_requests(t) if requests is None else requests).where("is_valid AND route = '/create_BFlower_admin'")
    return valid.select(stable_id(F.lit("product"), "request_id").alias("id_bflower"), "form.*",
                        F.lit(1).alias("status_flowers"), "request_id")


def apply_catalog_edits(spark: SparkSession, tables, keep=None) -> StaffEdits:
    """Products added, overwritten (live ones only), and shown or hidden (deleted ones too)."""
    t = ShopTables.of(spark, tables)
    shows = F.col("route") == "/update_status_bflower_admin"
    adds = F.col("route") == "/create_BFlower_admin"
    edits = product_requests(t)
    valid = edits.where("is_valid")
    order = F.struct("received_at", "request_id")
    # The last overwrite and the last switch of a product are independent: they set different columns.
    changes = (valid.where(~adds & F.col("id").isNotNull()).groupBy(F.col("id").alias("_id"))
               .agg(F.max_by(F.struct("form", order.alias("at")), F.when(~shows, order)).alias("_form"),
                    F.max_by(F.struct("status", order.alias("at")), F.when(shows, order)).alias("_show")))
    if keep is not None:
        changes = keep(changes)
    old = t.bunch_flowers
    joined = old.join(changes, old["id_bflower"] == changes["_id"], "left")
    overwritten = F.col("_form").isNotNull() & F.col("delete_up").isNull()
    current = joined.select(
        *[F.when(overwritten, F.col(f"_form.form.{c}")).otherwise(F.col(c)).alias(c) if c in PRODUCT_COLUMNS
          else F.when(F.col("_show").isNotNull(), F.col("_show.status")).otherwise(F.col(c)).alias(c)
          if c == "status_flowers" else F.col(c) for c in old.columns],
        F.greatest(F.when(overwritten, F.col("_form.at")), F.col("_show.at"))["request_id"].alias("request_id"))
    added = added_products(t, edits)
    columns = ["request_id", "id_bflower", *PRODUCT_COLUMNS, "status_flowers"]
    summary = (current.where("request_id IS NOT NULL").select(*columns)
               .unionByName(added.withColumn("id_bflower", F.lit(None).cast("string")).select(*columns)))
    return StaffEdits(summary, {"bunch_flowers": insert_rows(current.select(*old.columns), added)},
                      quarantined_requests(edits))


def catalog_edits(spark: SparkSession, tables) -> DataFrame:
    """Every product that staff added or changed, as it is after all edits; added ones have no id here."""
    return apply_catalog_edits(spark, tables).summary
