"""Order, cart and revenue queries over bills and their lines.

Lines are the largest table.  Every query here touches it through one of two
shapes: de-duplicated and hash-partitioned by bill id (when bills matter), or
de-duplicated by line id (when only products or bundles matter).  Aggregates
are computed per bill or per product before any join to wide tables, and the
fixed-size material tables are joined last, where the planner broadcasts them.

Which bills and lines count differs from query to query (paid vs sent, deleted
lines in or out, cancelled bills in or out); each query states its own rule and
they are deliberately not unified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.functions.columns import line_value, month_of
from posy.operators.images import keeps_after_image_filter, with_images
from posy.operators.lines import distinct_lines, lines_by_bill, lines_with_bills, with_recipe
from posy.plans.catalog import storefront_rows, with_material_names
from posy.sources.tables import ShopTables

# ---------------------------------------------------------------- dashboard


def _paid_live_bills(t: ShopTables) -> DataFrame:
    return t.bill_flower.where((F.col("status") == 1) & F.col("delete_up").isNull())


def bill_totals(spark: SparkSession, tables) -> DataFrame:
    """Paid live bills with the value of all their lines and the customer's name."""
    t = ShopTables.of(spark, tables)
    per_bill = (lines_by_bill(t.bill_detail_flower, ["price", "amount"])
                .groupBy("bill_id_flower").agg(F.sum(line_value()).alias("total")))
    bills = _paid_live_bills(t).select("id_bill_flower", "send_flowers_id", "user_customers_id")
    users = t.user_customers.select(F.col("id_uc").alias("_uid"), "fname", "lname")
    return (bills.join(per_bill, bills["id_bill_flower"] == per_bill["bill_id_flower"], "left")
            .join(users, bills["user_customers_id"] == users["_uid"], "left")
            .select(F.col("id_bill_flower").alias("id_bill"), "total",
                    F.col("send_flowers_id").alias("txt_send"), "fname", "lname"))


def _sent_bills(t: ShopTables) -> DataFrame:
    """Live bills in send state 1 or more (cancelled 4 included, null excluded)."""
    return (t.bill_flower.where(F.col("delete_up").isNull() & (F.col("status_send") >= 1))
            .select("id_bill_flower", month_of("create_up").alias("month")))


def _sent_lines(t: ShopTables, kind_col: str | None) -> DataFrame:
    """Live lines (of one kind, or both) of sent bills, each once, with month and value."""
    lines = t.bill_detail_flower.where(F.col("delete_up").isNull())
    if kind_col:
        lines = lines.where(F.col(kind_col).isNotNull())
    kinds = [] if kind_col else ["id_bflower", "id_create_bflower"]
    return (lines_with_bills(lines, _sent_bills(t), [*kinds, "price", "amount"], ["month"])
            .withColumn("value", line_value()))


def revenue_by_month_custom(spark: SparkSession, tables) -> DataFrame:
    """Revenue per month from live custom-bundle lines of sent bills."""
    t = ShopTables.of(spark, tables)
    return (_sent_lines(t, "id_create_bflower").groupBy("month")
            .agg(F.sum("value").alias("total_payment")))


def revenue_by_month_products(spark: SparkSession, tables) -> DataFrame:
    """Revenue per month from live catalog-product lines of sent bills."""
    t = ShopTables.of(spark, tables)
    return (_sent_lines(t, "id_bflower").groupBy("month")
            .agg(F.sum("value").alias("total_payment")))


def revenue_total_custom(spark: SparkSession, tables) -> DataFrame:
    """Overall line count and value of live custom lines of sent bills (always one row)."""
    t = ShopTables.of(spark, tables)
    return _sent_lines(t, "id_create_bflower").agg(F.count("value").alias("count_payment"),
                                                    F.sum("value").alias("total_payment"))


def revenue_total_products(spark: SparkSession, tables) -> DataFrame:
    """Overall line count and value of live product lines of sent bills (always one row)."""
    t = ShopTables.of(spark, tables)
    return _sent_lines(t, "id_bflower").agg(F.count("value").alias("count_payment"),
                                            F.sum("value").alias("total_payment"))


def active_months(spark: SparkSession, tables) -> DataFrame:
    """Months with at least one live bill in send state 1 or more."""
    t = ShopTables.of(spark, tables)
    return _sent_bills(t).select("month").distinct()


ACTIVE_MONTHS_SQL = """
SELECT DISTINCT strftime(create_up, '%Y-%m') AS month FROM bill_flower
WHERE delete_up IS NULL AND status_send >= 1
"""


def monthly_revenue_by_kind(spark: SparkSession, tables) -> DataFrame:
    """Each active month with product-line and custom-line revenue side by side."""
    t = ShopTables.of(spark, tables)
    sums = (_sent_lines(t, None).groupBy("month")
            .agg(F.sum(F.when(F.col("id_bflower").isNotNull(), F.col("value"))).alias("revenue_products"),
                 F.sum(F.when(F.col("id_create_bflower").isNotNull(), F.col("value"))).alias("revenue_custom"))
            .withColumnRenamed("month", "_m"))
    months = _sent_bills(t).select("month").distinct()
    return (months.join(sums, months["month"] == sums["_m"], "left")
            .select("month", "revenue_products", "revenue_custom"))


def units_per_product(spark: SparkSession, tables) -> DataFrame:
    """Units per live named product over all live lines, zero-filled, ascending."""
    t = ShopTables.of(spark, tables)
    units = (distinct_lines(t.bill_detail_flower.where(F.col("delete_up").isNull()
                                                       & F.col("id_bflower").isNotNull()),
                            ["id_bflower", "amount"])
             .groupBy("id_bflower").agg(F.sum("amount").alias("units"))
             .withColumnRenamed("id_bflower", "_p"))
    products = (t.bunch_flowers.where(F.col("delete_up").isNull() & F.col("name_code").isNotNull())
                .select("id_bflower", "name_code"))
    return (products.join(units, products["id_bflower"] == units["_p"], "left")
            .select("id_bflower", "name_code",
                    F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("total_amount"))
            .orderBy("total_amount", "id_bflower"))


UNITS_PER_PRODUCT_SQL = """
WITH d AS (SELECT DISTINCT id_detail_flower, id_bflower, amount, delete_up FROM bill_detail_flower)
SELECT bf.id_bflower, bf.name_code, CAST(COALESCE(SUM(d.amount), 0) AS BIGINT) AS total_amount
FROM bunch_flowers bf LEFT JOIN d ON d.id_bflower = bf.id_bflower AND d.delete_up IS NULL
WHERE bf.delete_up IS NULL AND bf.name_code IS NOT NULL
GROUP BY bf.id_bflower, bf.name_code
ORDER BY total_amount, bf.id_bflower
"""


def revenue_by_month_and_kind(t: ShopTables) -> DataFrame:
    """Per month of sent bills: value, line count and presence of product and of custom lines.

    One aggregate over the live lines of sent bills from which all four revenue
    figures of the dashboard follow, so the dashboard reads the lines once.
    """
    is_product, is_custom = F.col("id_bflower").isNotNull(), F.col("id_create_bflower").isNotNull()
    return _sent_lines(t, None).groupBy("month").agg(
        F.sum(F.when(is_product, F.col("value"))).alias("products_value"),
        F.count(F.when(is_product, F.col("value"))).alias("products_lines"),
        F.max(is_product).alias("has_products"),
        F.sum(F.when(is_custom, F.col("value"))).alias("custom_value"),
        F.count(F.when(is_custom, F.col("value"))).alias("custom_lines"),
        F.max(is_custom).alias("has_custom"))


def admin_dashboard_sets(spark: SparkSession, tables) -> dict[str, DataFrame]:
    """The seven result sets of the admin dashboard over one set of table versions."""
    t = ShopTables.of(spark, tables)
    monthly = revenue_by_month_and_kind(t)

    def per_month(kind: str) -> DataFrame:
        return monthly.where(F.col(f"has_{kind}")).select("month", F.col(f"{kind}_value").alias("total_payment"))

    def overall(kind: str) -> DataFrame:
        return monthly.agg(F.coalesce(F.sum(f"{kind}_lines"), F.lit(0)).alias("count_payment"),
                           F.sum(f"{kind}_value").alias("total_payment"))

    return {
        "bill_totals": bill_totals(spark, t),
        "revenue_by_month_custom": per_month("custom"),
        "revenue_by_month_products": per_month("products"),
        "revenue_total_custom": overall("custom"),
        "revenue_total_products": overall("products"),
        "active_months": active_months(spark, t),
        "units_per_product": units_per_product(spark, t),
    }


def admin_dashboard(spark: SparkSession, tables) -> DataFrame:
    """One row per dashboard result set: its name, row count and headline value.

    The headline value is the set's money (or unit) total: bill values, monthly
    revenue, overall revenue, units; null for the month axis.
    """
    sets = admin_dashboard_sets(spark, tables)
    measure = {"bill_totals": "total", "revenue_by_month_custom": "total_payment",
               "revenue_by_month_products": "total_payment", "revenue_total_custom": "total_payment",
               "revenue_total_products": "total_payment", "active_months": None,
               "units_per_product": "total_amount"}
    parts = []
    for name, df in sets.items():
        value = F.sum(measure[name]).cast("decimal(38,2)") if measure[name] else F.lit(None).cast("decimal(38,2)")
        parts.append(df.agg(F.lit(name).alias("result_set"), F.count(F.lit(1)).alias("rows"),
                            value.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- admin order pages


def preorder_kpis(spark: SparkSession, tables) -> DataFrame:
    """Custom lines of live, not cancelled bills: counts overall, pending, done, and value."""
    t = ShopTables.of(spark, tables)
    bills = (t.bill_flower.where(F.col("delete_up").isNull() & F.col("status_send").isNotNull()
                                 & (F.col("status_send") != 4))
             .select("id_bill_flower", "status_send"))
    lines = lines_with_bills(t.bill_detail_flower.where(F.col("id_create_bflower").isNotNull()), bills,
                             ["id_create_bflower", "price", "amount"], ["status_send"])
    bundles = t.detail_flowers.select(F.col("id_df").alias("_df"), F.col("delete_up").alias("_df_deleted"))
    rows = (lines.join(bundles, lines["id_create_bflower"] == bundles["_df"], "left")
            .where(F.col("_df_deleted").isNull()))
    has_bundle = F.col("_df").isNotNull()
    return rows.agg(
        F.count(F.when(has_bundle, F.lit(1))).alias("total"),
        F.count(F.when(has_bundle & F.col("status_send").isin(0, 1), F.lit(1))).alias("total_available"),
        F.sum(line_value()).alias("total_price"),
        F.count(F.when(has_bundle & F.col("status_send").isin(2, 3), F.lit(1))).alias("total_sold_out"))


def _paid_product_lines(t: ShopTables, bill_filter) -> DataFrame:
    bills = _paid_live_bills(t).where(bill_filter).select("id_bill_flower", "status_send")
    return lines_with_bills(t.bill_detail_flower.where(F.col("id_bflower").isNotNull()), bills,
                            ["price", "amount"], ["status_send"])


def order_kpis(spark: SparkSession, tables) -> DataFrame:
    """Paid live bills with product lines, not cancelled: counted overall, pending, done; line value.

    Bills are counted after one aggregate per bill (the lines are already
    partitioned by bill), instead of three distinct counts over lines.
    """
    t = ShopTables.of(spark, tables)
    lines = _paid_product_lines(t, F.col("status_send").isNotNull() & (F.col("status_send") != 4))
    per_bill = lines.groupBy("bill_id_flower", "status_send").agg(F.sum(line_value()).alias("value"))
    return per_bill.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("status_send").isin(0, 1), F.lit(1))).alias("total_available"),
        F.sum("value").alias("total_price"),
        F.count(F.when(F.col("status_send").isin(2, 3), F.lit(1))).alias("total_sold_out"))


ADDRESS_COLUMNS = ["id_send_flowers", "code_send", "fname", "lname", "nname", "tel", "date_send",
                   "txt_address", "street", "district", "subdistrict", "province", "zip_code"]


def _with_address(df: DataFrame, t: ShopTables, key: str, columns: list[str]) -> DataFrame:
    addr = t.send_flowers.select(F.col("id_send_flowers").alias("_addr"), *columns)
    return df.join(addr, df[key] == addr["_addr"], "left").drop("_addr")


def order_list(spark: SparkSession, tables) -> DataFrame:
    """Each paid live bill with product lines: value, units, payment, comment and address."""
    t = ShopTables.of(spark, tables)
    bill_cols = ["status_send", "create_up", "txt_id_order", "url_payment", "total_payment", "comment",
                 "send_flowers_id"]
    sums = (lines_by_bill(t.bill_detail_flower.where(F.col("id_bflower").isNotNull()), ["price", "amount"])
            .groupBy("bill_id_flower").agg(F.sum(line_value()).alias("total"), F.sum("amount").cast("bigint").alias("amount")))
    bills = _paid_live_bills(t).select("id_bill_flower", *bill_cols)
    per_bill = sums.join(bills, sums["bill_id_flower"] == bills["id_bill_flower"])
    return (_with_address(per_bill, t, "send_flowers_id", ADDRESS_COLUMNS)
            .select(F.col("bill_id_flower").alias("id"), F.col("status_send").alias("send_state"), "total",
                    "amount", "create_up", "txt_id_order", "url_payment", "total_payment", "comment",
                    *ADDRESS_COLUMNS))


def _bundle_material_names(df: DataFrame, t: ShopTables, names: dict[str, str]) -> DataFrame:
    """Join the material rows a bundle's ids match; ``names`` maps output column to source."""
    fl = t.flowers.select(F.col("id_flower").alias("_fl_id"), F.col("name").alias("_fl_name"))
    pa = t.paper.select(F.col("id_paper").alias("_pa_id"), F.col("name_paper").alias("_pa_name"))
    pm = t.paper_money.select(F.col("id_pm").alias("_pm_id"), F.col("name_pm").alias("_pm_name"))
    ac = t.accessories.select(F.col("id_acc").alias("_ac_id"), F.col("name_acc").alias("_ac_name"))
    out = (df.join(fl, df["flower_id"] == fl["_fl_id"], "left")
           .join(pa, df["paper_id"] == pa["_pa_id"], "left")
           .join(pm, df["pm_id"] == pm["_pm_id"], "left")
           .join(ac, df["acc_id"] == ac["_ac_id"], "left"))
    for target, source in names.items():
        out = out.withColumn(target, F.col(source))
    return out


def preorder_list(spark: SparkSession, tables) -> DataFrame:
    """Each live custom line of a paid live bill with bundle materials, bill state and address."""
    t = ShopTables.of(spark, tables)
    bill_cols = ["status_send", "txt_id_order", "total_payment", "comment", "send_flowers_id"]
    lines = lines_with_bills(
        t.bill_detail_flower.where(F.col("delete_up").isNull() & F.col("id_create_bflower").isNotNull()),
        _paid_live_bills(t).select("id_bill_flower", *bill_cols),
        ["id_create_bflower", "price", "amount", "txt_send_flower"], bill_cols)
    bundles = (t.detail_flowers.where(F.col("delete_up").isNull())
               .select("id_df", "flower_id", "paper_id", "pm_id", "acc_id",
                       F.col("create_up").alias("create_update")))
    rows = lines.join(bundles, lines["id_create_bflower"] == bundles["id_df"], "inner")
    rows = _bundle_material_names(rows, t, {"flower_name": "_fl_name", "name_paper": "_pa_name",
                                            "name_paper_money": "_pm_name", "name_access": "_ac_name"})
    rows = _with_address(rows, t, "send_flowers_id",
                         ["fname", "lname", "tel", "txt_address", "province", "zip_code", "code_send",
                          "date_send"])
    return rows.select("id_detail_flower", F.col("bill_id_flower").alias("id"), "id_df",
                       F.col("status_send").alias("send_state"), "txt_id_order", "price", "amount",
                       "txt_send_flower", "create_update", "flower_name", "name_paper", "name_paper_money",
                       "name_access", "total_payment", "comment", "fname", "lname", "tel", "txt_address",
                       "province", "zip_code", "code_send", "date_send")


def _live_product_lines(t: ShopTables) -> DataFrame:
    return t.bill_detail_flower.where(F.col("id_bflower").isNotNull() & F.col("delete_up").isNull())


def _with_product_and_recipe(lines: DataFrame, t: ShopTables) -> DataFrame:
    """``lines`` with their product's name, first live image and material names.

    A line whose product has image rows but none live is dropped; a line whose
    product is missing keeps null product columns.

    Products are hashed and lines stream past them: one product can hold a tenth of all
    lines, which a merge join would sort in one task.
    """
    products = with_images(
        t.bunch_flowers.select(F.col("id_bflower").alias("_p"), "name_code", "id_flower", "paper_id",
                               "paper_m_id", "acc_id"), t.image_all, key="_p")
    products = with_material_names(products, t).select(
        "_p", "name_code", "n_any", "n_live", F.col("live_url").alias("url_image"),
        "name_paper", "name_pm", "name", "name_acc")
    return (lines.join(products.hint("shuffle_hash"), lines["id_bflower"] == products["_p"], "left")
            .where(keeps_after_image_filter()))


def bill_lines_all(spark: SparkSession, tables) -> DataFrame:
    """Every live product line of every bill with first image and recipe material names."""
    t = ShopTables.of(spark, tables)
    lines = distinct_lines(_live_product_lines(t), ["bill_id_flower", "id_bflower", "txt_send_flower", "price", "amount"])
    return _with_product_and_recipe(lines, t).select(
        F.col("id_detail_flower").alias("id"), "bill_id_flower", "name_code", "txt_send_flower", "id_bflower",
        "url_image", "price", "amount", "name_paper", "name_pm", "name", "name_acc")


_PRODUCT_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM bill_detail_flower WHERE id_bflower IS NOT NULL AND delete_up IS NULL),
img AS (SELECT id_bflower, COUNT(*) AS n_any, COUNT(CASE WHEN delete_at IS NULL THEN 1 END) AS n_live,
               MIN(CASE WHEN delete_at IS NULL THEN url_image END) AS url
        FROM image_all GROUP BY id_bflower),
r AS (
  SELECT d.id_detail_flower, d.bill_id_flower, bf.name_code, d.txt_send_flower, d.id_bflower, img.url AS url_image,
         d.price, d.amount, p.name_paper, pm.name_pm, f.name, a.name_acc
  FROM d LEFT JOIN bunch_flowers bf ON bf.id_bflower = d.id_bflower
  LEFT JOIN img ON img.id_bflower = bf.id_bflower
  LEFT JOIN paper p ON p.id_paper = bf.paper_id
  LEFT JOIN paper_money pm ON pm.id_pm = bf.paper_m_id
  LEFT JOIN flowers f ON f.id_flower = bf.id_flower
  LEFT JOIN accessories a ON a.id_acc = bf.acc_id
  WHERE img.n_any IS NULL OR img.n_live > 0)
"""

BILL_LINES_ALL_SQL = _PRODUCT_LINES_SQL + """
SELECT id_detail_flower AS id, bill_id_flower, name_code, txt_send_flower, id_bflower, url_image, price, amount,
       name_paper, name_pm, name, name_acc FROM r
"""


def bill_lines(spark: SparkSession, tables) -> DataFrame:
    """Live product lines of every bill, one row per (bill, product name).

    Columns other than the name come from the group's line with the smallest
    line id, so the choice is repeatable; url_image is the smallest live image
    url over the group's products.
    """
    t = ShopTables.of(spark, tables)
    # One line per bill and product first, so that copies and lines without a bill are few before they meet by name.
    lines = (_live_product_lines(t).groupBy("bill_id_flower", "id_bflower")
             .agg(F.min(F.struct("id_detail_flower", "txt_send_flower", "price", "amount")).alias("line"))
             .select("bill_id_flower", "id_bflower", "line.*"))
    pick = F.struct("id_detail_flower", "txt_send_flower", "id_bflower", "price", "amount", "name_paper",
                    "name_pm", "name", "name_acc")
    # Dealt by bill before grouping: a popular product's lines would otherwise be sorted in the task that named them.
    grouped = (_with_product_and_recipe(lines, t).repartition("bill_id_flower", "name_code")
               .groupBy("bill_id_flower", "name_code")
               .agg(F.min(pick).alias("first"), F.min("url_image").alias("url_image")))
    return grouped.select(
        "bill_id_flower", "name_code", F.col("first.id_detail_flower").alias("id"), "first.txt_send_flower",
        "first.id_bflower", "url_image", "first.price", "first.amount", "first.name_paper", "first.name_pm",
        "first.name", "first.name_acc")


BILL_LINES_SQL = _PRODUCT_LINES_SQL + """,
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY bill_id_flower, name_code ORDER BY id_detail_flower) AS rn,
             MIN(url_image) OVER (PARTITION BY bill_id_flower, name_code) AS group_url
      FROM r)
SELECT bill_id_flower, name_code, id_detail_flower AS id, txt_send_flower, id_bflower, group_url AS url_image,
       price, amount, name_paper, name_pm, name, name_acc
FROM w WHERE rn = 1
"""


def material_demand_products(spark: SparkSession, tables) -> DataFrame:
    """Material ids each line draws through its product's recipe (all lines, once each)."""
    t = ShopTables.of(spark, tables)
    lines = distinct_lines(t.bill_detail_flower, ["bill_id_flower", "id_bflower"])
    recipe = t.bunch_flowers.select(F.col("id_bflower").alias("_p"), "id_flower", "acc_id", "paper_m_id",
                                    "paper_id")
    return (with_recipe(lines, "id_bflower", recipe, "_p")
            .select("bill_id_flower", "id_detail_flower", "id_bflower", "id_flower", "acc_id", "paper_m_id",
                    "paper_id"))


MATERIAL_DEMAND_PRODUCTS_SQL = """
WITH d AS (SELECT DISTINCT id_detail_flower, bill_id_flower, id_bflower FROM bill_detail_flower)
SELECT d.bill_id_flower, d.id_detail_flower, d.id_bflower, bf.id_flower, bf.acc_id, bf.paper_m_id, bf.paper_id
FROM d LEFT JOIN bunch_flowers bf ON bf.id_bflower = d.id_bflower
"""


def material_demand_custom(spark: SparkSession, tables) -> DataFrame:
    """Material ids each line draws through its custom bundle (all lines, once each)."""
    t = ShopTables.of(spark, tables)
    lines = distinct_lines(t.bill_detail_flower, ["bill_id_flower", "id_bflower", "id_create_bflower"])
    bundles = t.detail_flowers.select(F.col("id_df").alias("_df"), "flower_id", "acc_id", "pm_id", "paper_id")
    return (with_recipe(lines, "id_create_bflower", bundles, "_df")
            .select("bill_id_flower", "id_detail_flower", "id_bflower", "flower_id", "acc_id", "pm_id",
                    "paper_id"))


MATERIAL_DEMAND_CUSTOM_SQL = """
WITH d AS (SELECT DISTINCT id_detail_flower, bill_id_flower, id_bflower, id_create_bflower FROM bill_detail_flower)
SELECT d.bill_id_flower, d.id_detail_flower, d.id_bflower, df.flower_id, df.acc_id, df.pm_id, df.paper_id
FROM d LEFT JOIN detail_flowers df ON df.id_df = d.id_create_bflower
"""

# ---------------------------------------------------------------- customer pages


def open_carts(spark: SparkSession, tables) -> DataFrame:
    """Every customer's open cart lines of visible products, at today's price, with first image."""
    t = ShopTables.of(spark, tables)
    bills = (t.bill_flower.where((F.col("status") == 0) & F.col("delete_up").isNull())
             .select("id_bill_flower", "user_customers_id"))
    lines = lines_with_bills(
        t.bill_detail_flower.where(F.col("delete_up").isNull() & F.col("id_bflower").isNotNull()), bills,
        ["id_bflower", "txt_send_flower", "amount"], ["user_customers_id"])
    products = storefront_rows(t).select(F.col("id").alias("_p"), "name", "price", "url_image")
    return (lines.join(products, lines["id_bflower"] == products["_p"], "inner")
            .select(F.col("user_customers_id").alias("user_id"), F.col("id_detail_flower").alias("id"), "name",
                    "price", "txt_send_flower", F.col("amount").alias("quantity"),
                    F.col("url_image").alias("image")))


OPEN_CARTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bill_detail_flower)
SELECT b.user_customers_id AS user_id, d.id_detail_flower AS id, bf.name_code AS name, bf.price,
       d.txt_send_flower, d.amount AS quantity, MIN(img.url_image) AS image
FROM d JOIN bill_flower b ON b.id_bill_flower = d.bill_id_flower
JOIN bunch_flowers bf ON bf.id_bflower = d.id_bflower
LEFT JOIN image_all img ON img.id_bflower = bf.id_bflower
WHERE d.delete_up IS NULL AND b.status = 0 AND b.delete_up IS NULL AND bf.delete_up IS NULL
  AND bf.status_flowers = 1 AND img.delete_at IS NULL
GROUP BY ALL
"""


def order_tracking(spark: SparkSession, tables) -> DataFrame:
    """Customers' live product lines of paid orders with status, first image and address."""
    t = ShopTables.of(spark, tables)
    bills = _paid_live_bills(t).select("id_bill_flower", "user_customers_id", "status_send", "send_flowers_id",
                                       "create_up")
    lines = lines_with_bills(
        t.bill_detail_flower.where(F.col("delete_up").isNull() & F.col("id_create_bflower").isNull()
                                   & F.col("id_bflower").isNotNull()), bills,
        ["id_bflower", "price", "txt_send_flower", "amount"],
        ["user_customers_id", "status_send", "send_flowers_id", "create_up"])
    products = (with_images(t.bunch_flowers.where(F.col("delete_up").isNull())
                            .select(F.col("id_bflower").alias("_p"), "name_code"), t.image_all, key="_p")
                .where(F.col("n_live_url") > 0)
                .select("_p", "name_code", "live_url"))
    rows = lines.join(products, lines["id_bflower"] == products["_p"], "inner")
    addr_cols = ["fname", "lname", "txt_address", "street", "district", "subdistrict", "province", "zip_code",
                 "code_send"]
    rows = _with_address(rows, t, "send_flowers_id", addr_cols)
    return rows.select(F.col("user_customers_id").alias("user_id"), F.col("id_detail_flower").alias("id"),
                       F.col("name_code").alias("name"), "price", "status_send", "txt_send_flower",
                       F.col("amount").alias("quantity"), F.col("live_url").alias("image"), *addr_cols,
                       F.col("create_up").alias("date"))


def preorder_tracking(spark: SparkSession, tables) -> DataFrame:
    """Customers' live custom lines of paid orders with the bundle's materials and address."""
    t = ShopTables.of(spark, tables)
    bills = _paid_live_bills(t).select("id_bill_flower", "user_customers_id", "status_send", "send_flowers_id",
                                       "create_up")
    lines = lines_with_bills(
        t.bill_detail_flower.where(F.col("delete_up").isNull() & F.col("id_create_bflower").isNotNull()), bills,
        ["id_bflower", "id_create_bflower", "price", "txt_send_flower", "amount"],
        ["user_customers_id", "status_send", "send_flowers_id", "create_up"])
    deleted_products = (t.bunch_flowers.where(F.col("delete_up").isNotNull())
                        .select(F.col("id_bflower").alias("_gone")))
    # Most custom lines name no product; their own ids spread them over the join's tasks.
    product = F.coalesce(lines["id_bflower"], lines["id_detail_flower"])
    lines = lines.join(deleted_products, lines["id_bflower"].isNotNull() & (product == deleted_products["_gone"]),
                       "left_anti")
    bundles = t.detail_flowers.select(F.col("id_df").alias("_df"), "flower_id", "paper_id", "pm_id", "acc_id")
    rows = lines.join(bundles, lines["id_create_bflower"] == bundles["_df"], "left")
    rows = _bundle_material_names(rows, t, {
        "id_flower": "_fl_id", "flower_name": "_fl_name", "id_acc": "_ac_id", "name_acc": "_ac_name",
        "id_paper": "_pa_id", "name_paper": "_pa_name", "id_pm": "_pm_id", "name_pm": "_pm_name"})
    addr_cols = ["fname", "lname", "txt_address", "province", "zip_code", "code_send"]
    rows = _with_address(rows, t, "send_flowers_id", addr_cols)
    return rows.select(F.col("user_customers_id").alias("user_id"), F.col("id_detail_flower").alias("id"), "price",
                       "status_send", "txt_send_flower", F.col("amount").alias("quantity"),
                       F.col("create_up").alias("date"), *addr_cols, "id_flower", "flower_name", "id_acc",
                       "name_acc", "id_paper", "name_paper", "id_pm", "name_pm")


def customer_value(spark: SparkSession, tables) -> DataFrame:
    """Per live customer account: paid orders, units and value of their live lines, first and last order.

    Orders are the account's paid live bills; units and value come from those
    bills' live lines (each once).  Accounts without orders get zeros and null
    times.  Both sides are reduced per account with partial aggregation before
    the join, so a large corporate account does not gather in one task.
    """
    t = ShopTables.of(spark, tables)
    paid = _paid_live_bills(t).select("id_bill_flower", "user_customers_id", "create_up")
    per_user_bills = (paid.groupBy("user_customers_id")
                      .agg(F.count(F.lit(1)).alias("orders"), F.min("create_up").alias("first_order"),
                           F.max("create_up").alias("last_order"))
                      .withColumnRenamed("user_customers_id", "_ub"))
    lines = lines_with_bills(t.bill_detail_flower.where(F.col("delete_up").isNull()), paid,
                             ["price", "amount"], ["user_customers_id"])
    per_user_lines = (lines.groupBy("user_customers_id")
                      .agg(F.sum("amount").alias("units"), F.sum(line_value()).alias("value"))
                      .withColumnRenamed("user_customers_id", "_ul"))
    accounts = (t.user_customers.where(F.col("delete_up").isNull() & (F.col("role") == 0))
                .select("id_uc", "email"))
    return (accounts.join(per_user_bills, accounts["id_uc"] == per_user_bills["_ub"], "left")
            .join(per_user_lines, accounts["id_uc"] == per_user_lines["_ul"], "left")
            .select("id_uc", "email", F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
                    F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
                    F.coalesce(F.col("value"), F.lit(0)).cast("decimal(38,2)").alias("value"),
                    "first_order", "last_order"))


CUSTOMER_VALUE_SQL = """
WITH b AS (SELECT * FROM bill_flower WHERE status = 1 AND delete_up IS NULL),
d AS (SELECT DISTINCT * FROM bill_detail_flower WHERE delete_up IS NULL),
pb AS (SELECT user_customers_id AS u, COUNT(*) AS orders, MIN(create_up) AS first_order, MAX(create_up) AS last_order
       FROM b GROUP BY 1),
pv AS (SELECT b.user_customers_id AS u, SUM(d.amount) AS units, SUM(d.price * d.amount) AS value
       FROM d JOIN b ON b.id_bill_flower = d.bill_id_flower GROUP BY 1)
SELECT c.id_uc, c.email, COALESCE(pb.orders, 0) AS orders, CAST(COALESCE(pv.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(pv.value, 0) AS DECIMAL(38,2)) AS value, pb.first_order, pb.last_order
FROM user_customers c LEFT JOIN pb ON pb.u = c.id_uc LEFT JOIN pv ON pv.u = c.id_uc
WHERE c.delete_up IS NULL AND c.role = 0
"""
