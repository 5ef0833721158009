"""Sales reports: products bought together, repeat business, and sales by facet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posy.functions.columns import line_value, month_of, visible_product
from posy.operators.lines import lines_with_bills
from posy.sources.tables import ShopTables

RELATED_PRODUCTS = 10


def _paid_live_bills(t: ShopTables) -> DataFrame:
    return t.bill_flower.where((F.col("status") == 1) & F.col("delete_up").isNull())


def bought_together(spark: SparkSession, tables) -> DataFrame:
    """For each visible product, the visible products that most often share a paid order with it.

    Orders of the same products are counted before pairs are built, so a combination that
    sells a million times makes its pairs once.  An order's pairs are bounded by the catalog.
    """
    t = ShopTables.of(spark, tables)
    shown = t.bunch_flowers.where(visible_product())
    lines = (t.bill_detail_flower.where(F.col("delete_up").isNull() & F.col("id_bflower").isNotNull()
                                        & F.col("bill_id_flower").isNotNull())
             .select("bill_id_flower", "id_bflower").join(shown.select("id_bflower"), "id_bflower", "left_semi"))
    bills = _paid_live_bills(t).select(F.col("id_bill_flower").alias("bill_id_flower"))
    baskets = (lines.distinct().join(bills, "bill_id_flower", "left_semi")
               .groupBy("bill_id_flower").agg(F.sort_array(F.collect_set("id_bflower")).alias("basket"))
               .where(F.size("basket") > 1).groupBy("basket").agg(F.count("*").alias("n")))
    pairs = (baskets.select("n", "basket", F.posexplode("basket").alias("at", "a"))
             .select("n", "a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("orders")))
    both = (pairs.select("orders", F.explode(F.array(F.struct(F.col("a").alias("id_bflower"), F.col("b").alias("related_id")),
                                                     F.struct(F.col("b").alias("id_bflower"), F.col("a").alias("related_id"))))
                         .alias("p")).select("p.*", "orders"))
    best = Window.partitionBy("id_bflower").orderBy(F.desc("orders"), "related_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= RELATED_PRODUCTS)
    partners = shown.select(F.col("id_bflower").alias("related_id"), F.col("name_code").alias("name"), "price")
    return ranked.join(partners, "related_id").select("id_bflower", "rank", "related_id", "name", "price", "orders")


BOUGHT_TOGETHER_SQL = """
WITH p AS (SELECT id_bflower, name_code, price FROM bunch_flowers WHERE delete_up IS NULL AND status_flowers = 1),
basket AS (SELECT DISTINCT l.bill_id_flower AS bill, l.id_bflower AS product
           FROM bill_detail_flower l JOIN p USING (id_bflower) JOIN bill_flower b ON b.id_bill_flower = l.bill_id_flower
           WHERE l.delete_up IS NULL AND b.delete_up IS NULL AND b.status = 1),
pairs AS (SELECT x.product AS id_bflower, y.product AS related_id, COUNT(*) AS orders
          FROM basket x JOIN basket y ON x.bill = y.bill AND x.product <> y.product GROUP BY ALL),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_bflower ORDER BY orders DESC, related_id) AS rank FROM pairs)
SELECT r.id_bflower, r.rank, r.related_id, p.name_code AS name, p.price, r.orders
FROM ranked r JOIN p ON p.id_bflower = r.related_id WHERE r.rank <= 10
"""


def customer_cohorts(spark: SparkSession, tables) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered again in each later month.

    Orders are summed per customer and month first, so a customer's history is one short
    row per month, whatever the number of orders.
    """
    t = ShopTables.of(spark, tables)
    months = (_paid_live_bills(t)
              .groupBy("user_customers_id", (F.year("create_up") * 12 + F.month("create_up")).alias("at"),
                       month_of("create_up").alias("month")).agg(F.count("*").alias("n")))
    first = F.min(F.struct("at", "month")).over(Window.partitionBy("user_customers_id"))
    later = (months.withColumn("first", first)
             .groupBy(F.col("first.month").alias("cohort"), (F.col("at") - F.col("first.at")).alias("months_later"))
             .agg(F.count("*").alias("customers"), F.sum("n").alias("orders")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return later.withColumn("cohort_size", size)


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT user_customers_id AS who, date_trunc('month', create_up) AS m FROM bill_flower
           WHERE status = 1 AND delete_up IS NULL),
f AS (SELECT who, MIN(m) AS first FROM o GROUP BY who),
s AS (SELECT first, COUNT(*) AS cohort_size FROM f GROUP BY first)
SELECT strftime(f.first, '%Y-%m') AS cohort, CAST(date_diff('month', f.first, o.m) AS INTEGER) AS months_later,
       COUNT(DISTINCT o.who) AS customers, COUNT(*) AS orders, ANY_VALUE(s.cohort_size) AS cohort_size
FROM o JOIN f USING (who) JOIN s ON s.first = f.first GROUP BY f.first, o.m
"""


def sales_by_facet(spark: SparkSession, tables) -> DataFrame:
    """Units and revenue of catalog products in sent orders, per month and flower type, occasion, style and size.

    Lines are summed per month and product before they are counted under each of the four facets.
    """
    t = ShopTables.of(spark, tables)
    lines = t.bill_detail_flower.where(F.col("delete_up").isNull() & F.col("id_bflower").isNotNull())
    sent = (t.bill_flower.where(F.col("delete_up").isNull() & (F.col("status_send") >= 1))
            .select("id_bill_flower", month_of("create_up").alias("month")))
    sold = (lines_with_bills(lines, sent, ["id_bflower", "price", "amount"], ["month"])
            .groupBy("month", "id_bflower").agg(F.sum("amount").alias("units"), F.sum(line_value()).alias("revenue")))
    products = t.bunch_flowers.select("id_bflower", "typef_id", "chance_id", "id_style", "scalar_id")
    by_facet = (sold.join(products, "id_bflower", "left")
                .select("month", "units", "revenue",
                        F.expr("stack(4, 'type', typef_id, 'chance', chance_id, 'style', id_style, 'scalar', scalar_id)"
                               " AS (facet, id)"))
                .groupBy("month", "facet", "id")
                .agg(F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    names = t.facets.select(F.col("id").alias("_id"), F.expr(
        "stack(4, 'type', type_name, 'chance', chance_name, 'style', style_name, 'scalar', scalar_name) AS (_facet, name)"))
    return (by_facet.join(names, (F.col("id") == F.col("_id")) & (F.col("facet") == F.col("_facet")), "left")
            .select("month", "facet", "id", "name", "units", "revenue"))


SALES_BY_FACET_SQL = """
WITH l AS (SELECT DISTINCT id_detail_flower, bill_id_flower, id_bflower, price, amount FROM bill_detail_flower
           WHERE delete_up IS NULL AND id_bflower IS NOT NULL),
s AS (SELECT strftime(b.create_up, '%Y-%m') AS month, l.amount, l.price, p.*
      EXCLUDE (price) FROM l JOIN bill_flower b ON b.id_bill_flower = l.bill_id_flower
      LEFT JOIN bunch_flowers p ON p.id_bflower = l.id_bflower WHERE b.delete_up IS NULL AND b.status_send >= 1),
f AS (SELECT month, amount, price, 'type' AS facet, typef_id AS id FROM s
      UNION ALL SELECT month, amount, price, 'chance', chance_id FROM s
      UNION ALL SELECT month, amount, price, 'style', id_style FROM s
      UNION ALL SELECT month, amount, price, 'scalar', scalar_id FROM s)
SELECT f.month, f.facet, f.id, CASE f.facet WHEN 'type' THEN n.type_name WHEN 'chance' THEN n.chance_name
       WHEN 'style' THEN n.style_name ELSE n.scalar_name END AS name, SUM(f.amount) AS units, SUM(f.price * f.amount) AS revenue
FROM f LEFT JOIN facets n ON n.id = f.id GROUP BY ALL
"""
