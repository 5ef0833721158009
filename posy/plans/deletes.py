"""Soft deletes: staff delete requests, and deleting bills with their lines.

A soft delete stamps the row's deletion column (``delete_up`` or ``delete_at``)
instead of removing it; the shop stamps again when a deleted row is deleted a
second time, so there is no live guard here either.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.operators.changes import soft_delete
from posy.sources.requests import PARSED_REQUESTS_SQL_CTE, field, parsed_requests
from posy.sources.schema import DELETED_COL, KEY_COL
from posy.sources.tables import ShopTables

# Route of each staff delete request, the body field naming the row, and its table.
ADMIN_DELETES = [
    ("/del_bflower_admin", "$.id_bflower", "bunch_flowers"),
    ("/del_img_flower_admin", "$.id_img_bflower", "image_all"),
    ("/del_billdetail_bflower_admin", "$.id_bill_detail_flower", "bill_detail_flower"),
]


@dataclass
class SoftDeleteResult:
    summary: DataFrame
    tables: dict[str, DataFrame]


def apply_admin_soft_deletes(spark: SparkSession, tables) -> SoftDeleteResult:
    """Stamp every row named by a staff delete request with its latest request's time."""
    t = ShopTables.of(spark, tables)
    summaries, new_tables = [], {}
    for route, path, table in ADMIN_DELETES:
        key, deleted = KEY_COL[table], DELETED_COL[table]
        parsed = parsed_requests(t.shop_requests.where(F.col("route") == route)).where(F.col("is_valid"))
        stamps = (parsed.select(field(path).alias(key), "received_at")
                  .groupBy(key).agg(F.max("received_at").alias("stamp")))
        target = t.table(table)
        changed = target.select(key, deleted).join(stamps, key)
        if table == "bill_detail_flower":  # it may hold a row twice
            changed = changed.distinct()
        summaries.append(changed.select(F.lit(table).alias("table_name"), F.col(key).alias("id"),
                                        F.col("stamp").alias("deleted_at"),
                                        F.col(deleted).isNull().alias("was_live")))
        new_tables[table] = soft_delete(target, key, stamps, deleted)
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    return SoftDeleteResult(summary=summary, tables=new_tables)


def admin_soft_deletes(spark: SparkSession, tables) -> DataFrame:
    """Rows soft-deleted by staff requests: new deletion time and whether they were live."""
    return apply_admin_soft_deletes(spark, tables).summary


CASCADE_STAMP = dt.datetime(2026, 1, 1)


def cancelled_live_bills(t: ShopTables) -> DataFrame:
    """Key set used by the cascade job: live bills in send state 4 (cancelled)."""
    return (t.bill_flower.where((F.col("status_send") == 4) & F.col("delete_up").isNull())
            .select("id_bill_flower"))


def apply_soft_delete_cascade(spark: SparkSession, tables, bill_ids: DataFrame | None = None,
                              stamp: dt.datetime = CASCADE_STAMP) -> SoftDeleteResult:
    """Soft-delete the bills in ``bill_ids`` and all their lines with one time stamp.

    ``bill_ids`` (column id_bill_flower) defaults to the cancelled live bills.
    """
    t = ShopTables.of(spark, tables)
    keys = (bill_ids if bill_ids is not None else cancelled_live_bills(t)).select("id_bill_flower").distinct()
    ts = F.lit(stamp.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    bills = t.bill_flower.join(keys, "id_bill_flower", "left_semi")
    lines = (t.bill_detail_flower.select("id_detail_flower", "bill_id_flower", "delete_up")
             .join(keys.withColumnRenamed("id_bill_flower", "bill_id_flower"), "bill_id_flower", "left_semi").distinct())
    summary = (bills.select(F.lit("bill_flower").alias("table_name"), F.col("id_bill_flower").alias("id"),
                            F.col("delete_up").alias("previous_delete_up"))
               .unionByName(lines.select(F.lit("bill_detail_flower").alias("table_name"),
                                         F.col("id_detail_flower").alias("id"),
                                         F.col("delete_up").alias("previous_delete_up"))))
    bill_stamps = keys.select("id_bill_flower", ts.alias("stamp"))
    new_bills = soft_delete(t.bill_flower, "id_bill_flower", bill_stamps, "delete_up")
    line_keys = keys.select(F.col("id_bill_flower").alias("_k"))
    old = t.bill_detail_flower
    hit = old.join(line_keys, old["bill_id_flower"] == line_keys["_k"], "left")
    new_lines = hit.select(*[F.when(F.col("_k").isNotNull(), ts).otherwise(F.col(c)).alias(c)
                             if c == "delete_up" else F.col(c) for c in old.columns])
    return SoftDeleteResult(summary=summary, tables={"bill_flower": new_bills, "bill_detail_flower": new_lines})


def soft_delete_cascade(spark: SparkSession, tables) -> DataFrame:
    """Rows stamped by deleting the cancelled live bills with their lines, with previous time."""
    return apply_soft_delete_cascade(spark, tables).summary


ADMIN_SOFT_DELETES_SQL = "WITH " + PARSED_REQUESTS_SQL_CTE + """,
s AS (SELECT route, CASE route WHEN '/del_bflower_admin' THEN j->>'id_bflower'
                               WHEN '/del_img_flower_admin' THEN j->>'id_img_bflower'
                               ELSE j->>'id_bill_detail_flower' END AS id, MAX(received_at) AS stamp
      FROM req WHERE is_valid AND route IN ('/del_bflower_admin', '/del_img_flower_admin', '/del_billdetail_bflower_admin')
      GROUP BY 1, 2)
SELECT 'bunch_flowers' AS table_name, p.id_bflower AS id, s.stamp AS deleted_at, p.delete_up IS NULL AS was_live
FROM bunch_flowers p JOIN s ON s.route = '/del_bflower_admin' AND s.id = p.id_bflower
UNION ALL
SELECT 'image_all', i.id_image, s.stamp, i.delete_at IS NULL
FROM image_all i JOIN s ON s.route = '/del_img_flower_admin' AND s.id = i.id_image
UNION ALL
SELECT DISTINCT 'bill_detail_flower', l.id_detail_flower, s.stamp, l.delete_up IS NULL
FROM bill_detail_flower l JOIN s ON s.route = '/del_billdetail_bflower_admin' AND s.id = l.id_detail_flower
"""

SOFT_DELETE_CASCADE_SQL = """
WITH k AS (SELECT id_bill_flower FROM bill_flower WHERE status_send = 4 AND delete_up IS NULL)
SELECT 'bill_flower' AS table_name, id_bill_flower AS id, delete_up AS previous_delete_up
FROM bill_flower WHERE id_bill_flower IN (SELECT id_bill_flower FROM k)
UNION ALL
SELECT DISTINCT 'bill_detail_flower', id_detail_flower, delete_up
FROM bill_detail_flower WHERE bill_id_flower IN (SELECT id_bill_flower FROM k)
"""
