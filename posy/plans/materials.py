"""Material stock lists, stock tiers, flower pages and the customer list.

Materials (flowers, wrapping paper, banknote folds, accessories) are small
tables of fixed size.  ``amount`` is units in stock and ``ratio`` the units one
bouquet uses, so floor(amount / ratio) is how many bouquets the stock allows.
Id 0 is the "none" choice of a recipe and is left out where the shop's lists
leave it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.functions.columns import bouquets
from posy.operators.stock import tier_counts
from posy.sources.tables import ShopTables


def _live(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def stock_tiers_flowers(spark: SparkSession, tables) -> DataFrame:
    """Live flowers (id != 0) by bouquets their stock allows: > 3, 1 to 3, none."""
    t = ShopTables.of(spark, tables)
    rows = _live(t.flowers, "delete_up").where(F.col("id_flower") != 0)
    return tier_counts(rows, bouquets("amount_flower", "ratio_flower"))


def stock_tiers_paper(spark: SparkSession, tables) -> DataFrame:
    """Live papers (id != 0) by bouquets their stock allows."""
    t = ShopTables.of(spark, tables)
    rows = _live(t.paper, "delete_up").where(F.col("id_paper") != 0)
    return tier_counts(rows, bouquets("amount_paper", "ratio_paper"))


def stock_tiers_paper_money(spark: SparkSession, tables) -> DataFrame:
    """Live banknote folds (id != 0) by bouquets their stock allows."""
    t = ShopTables.of(spark, tables)
    rows = _live(t.paper_money, "delete_at").where(F.col("id_pm") != 0)
    return tier_counts(rows, bouquets("amount_pm", "ratio_pm"))


def _tiers_sql(table: str, key: str, amount: str, ratio: str, deleted: str) -> str:
    q = f"floor({amount}::DOUBLE / NULLIF({ratio}, 0))"
    return f"""
SELECT COUNT(*) AS total,
       CAST(SUM(CASE WHEN {q} > 3 THEN 1 ELSE 0 END) AS BIGINT) AS total_available,
       CAST(SUM(CASE WHEN {q} BETWEEN 1 AND 3 THEN 1 ELSE 0 END) AS BIGINT) AS total_almost,
       CAST(SUM(CASE WHEN {q} = 0 THEN 1 ELSE 0 END) AS BIGINT) AS total_sold_out
FROM {table} WHERE {deleted} IS NULL AND {key} <> 0
"""


STOCK_TIERS_FLOWERS_SQL = _tiers_sql("flowers", "id_flower", "amount_flower", "ratio_flower", "delete_up")
STOCK_TIERS_PAPER_SQL = _tiers_sql("paper", "id_paper", "amount_paper", "ratio_paper", "delete_up")
STOCK_TIERS_PAPER_MONEY_SQL = _tiers_sql("paper_money", "id_pm", "amount_pm", "ratio_pm", "delete_at")


def stock_tiers_accessories(spark: SparkSession, tables) -> DataFrame:
    """Live accessories (id != 0): count, units in stock, items with 1 to 3 units, with none."""
    t = ShopTables.of(spark, tables)
    rows = _live(t.accessories, "delete_at").where(F.col("id_acc") != 0)
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("amount_acc").cast("bigint").alias("total_available"),
        F.sum(F.when(F.col("amount_acc").between(1, 3), 1).otherwise(0)).cast("bigint").alias("total_almost"),
        F.sum(F.when(F.col("amount_acc") == 0, 1).otherwise(0)).cast("bigint").alias("total_sold_out"))


STOCK_TIERS_ACCESSORIES_SQL = """
SELECT COUNT(*) AS total, CAST(SUM(amount_acc) AS BIGINT) AS total_available,
       CAST(SUM(CASE WHEN amount_acc BETWEEN 1 AND 3 THEN 1 ELSE 0 END) AS BIGINT) AS total_almost,
       CAST(SUM(CASE WHEN amount_acc = 0 THEN 1 ELSE 0 END) AS BIGINT) AS total_sold_out
FROM accessories WHERE delete_at IS NULL AND id_acc <> 0
"""


def stock_tiers_products(spark: SparkSession, tables) -> DataFrame:
    """Live products by how many bouquets their flower's stock allows."""
    t = ShopTables.of(spark, tables)
    products = t.bunch_flowers.where(F.col("delete_up").isNull()).select("id_flower")
    fl = t.flowers.select(F.col("id_flower").alias("_f_id"), "amount_flower", "ratio_flower")
    rows = products.join(fl, products["id_flower"] == fl["_f_id"], "left")
    return tier_counts(rows, bouquets("amount_flower", "ratio_flower"))


STOCK_TIERS_PRODUCTS_SQL = """
WITH r AS (SELECT floor(f.amount_flower::DOUBLE / NULLIF(f.ratio_flower, 0)) AS q
           FROM bunch_flowers bf LEFT JOIN flowers f ON f.id_flower = bf.id_flower WHERE bf.delete_up IS NULL)
SELECT COUNT(*) AS total,
       CAST(SUM(CASE WHEN q > 3 THEN 1 ELSE 0 END) AS BIGINT) AS total_available,
       CAST(SUM(CASE WHEN q BETWEEN 1 AND 3 THEN 1 ELSE 0 END) AS BIGINT) AS total_almost,
       CAST(SUM(CASE WHEN q = 0 THEN 1 ELSE 0 END) AS BIGINT) AS total_sold_out
FROM r
"""


def flowers_available(spark: SparkSession, tables) -> DataFrame:
    """Admin flower stock list with the bouquets each live flower's stock allows."""
    t = ShopTables.of(spark, tables)
    return (_live(t.flowers, "delete_up").where(F.col("id_flower") != 0)
            .select("id_flower", "name", "price_flower", "color_id", F.col("status_flowers").alias("status"),
                    F.col("url_image").alias("image"),
                    bouquets("amount_flower", "ratio_flower").alias("available"),
                    F.col("amount_flower").alias("amount"), F.col("ratio_flower").alias("ratio"), "meaning"))


FLOWERS_AVAILABLE_SQL = """
SELECT id_flower, name, price_flower, color_id, status_flowers AS status, url_image AS image,
       CAST(floor(amount_flower::DOUBLE / NULLIF(ratio_flower, 0)) AS BIGINT) AS available,
       amount_flower AS amount, ratio_flower AS ratio, meaning
FROM flowers WHERE delete_up IS NULL AND id_flower <> 0
"""


def paper_available(spark: SparkSession, tables) -> DataFrame:
    """Admin wrapping-paper stock list (id 0 included, as the shop lists it)."""
    t = ShopTables.of(spark, tables)
    return (_live(t.paper, "delete_up")
            .select("id_paper", "price_paper", F.col("name_paper").alias("name"),
                    F.col("status_paper").alias("status"), F.col("img_paper").alias("image"),
                    bouquets("amount_paper", "ratio_paper").alias("available"),
                    F.col("amount_paper").alias("amount"), F.col("ratio_paper").alias("ratio")))


PAPER_AVAILABLE_SQL = """
SELECT id_paper, price_paper, name_paper AS name, status_paper AS status, img_paper AS image,
       CAST(floor(amount_paper::DOUBLE / NULLIF(ratio_paper, 0)) AS BIGINT) AS available,
       amount_paper AS amount, ratio_paper AS ratio
FROM paper WHERE delete_up IS NULL
"""


def paper_money_available(spark: SparkSession, tables) -> DataFrame:
    """Admin banknote-fold stock list, id 0 left out."""
    t = ShopTables.of(spark, tables)
    return (_live(t.paper_money, "delete_at").where(F.col("id_pm") != 0)
            .select("id_pm", F.col("name_pm").alias("name"), "price_pm",
                    F.col("status_paper_money").alias("status"), F.col("img_pm").alias("image"),
                    bouquets("amount_pm", "ratio_pm").alias("available"),
                    F.col("amount_pm").alias("amount"), F.col("ratio_pm").alias("ratio")))


PAPER_MONEY_AVAILABLE_SQL = """
SELECT id_pm, name_pm AS name, price_pm, status_paper_money AS status, img_pm AS image,
       CAST(floor(amount_pm::DOUBLE / NULLIF(ratio_pm, 0)) AS BIGINT) AS available,
       amount_pm AS amount, ratio_pm AS ratio
FROM paper_money WHERE delete_at IS NULL AND id_pm <> 0
"""


def accessories_list(spark: SparkSession, tables) -> DataFrame:
    """Admin accessory stock list, id 0 left out."""
    t = ShopTables.of(spark, tables)
    return (_live(t.accessories, "delete_at").where(F.col("id_acc") != 0)
            .select("id_acc", "price_acc", F.col("name_acc").alias("name"),
                    F.col("status_acc").alias("status"), F.col("img_acc").alias("image"),
                    F.col("amount_acc").alias("amount")))


ACCESSORIES_LIST_SQL = """
SELECT id_acc, price_acc, name_acc AS name, status_acc AS status, img_acc AS image, amount_acc AS amount
FROM accessories WHERE delete_at IS NULL AND id_acc <> 0
"""


def _material_rows(t: ShopTables, with_price: bool) -> dict[str, DataFrame]:
    """The four material tables mapped to kind, id, name, image (and price)."""
    spec = {
        "paper": (t.paper, "id_paper", "name_paper", "img_paper", "price_paper", "delete_up"),
        "accessories": (t.accessories, "id_acc", "name_acc", "img_acc", "price_acc", "delete_at"),
        "paper_money": (t.paper_money, "id_pm", "name_pm", "img_pm", "price_pm", "delete_at"),
        "flowers": (t.flowers, "id_flower", "name", "url_image", "price_flower", "delete_up"),
    }
    out = {}
    for kind, (df, key, name, image, price, deleted) in spec.items():
        cols = [F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(name).alias("name"),
                F.col(image).alias("image")]
        if with_price:
            cols.append(F.col(price).alias("price"))
        out[kind] = df.where(F.col(deleted).isNull()), cols
    return out


def preorder_materials(spark: SparkSession, tables) -> DataFrame:
    """Materials offered on the custom-bouquet page: live, shown, id 0 left out except paper."""
    t = ShopTables.of(spark, tables)
    shown = {"paper": F.col("status_paper") == 1,
             "accessories": (F.col("status_acc") == 1) & (F.col("id_acc") != 0),
             "paper_money": (F.col("status_paper_money") == 1) & (F.col("id_pm") != 0),
             "flowers": (F.col("status_flowers") == 1) & (F.col("id_flower") != 0)}
    parts = [df.where(shown[kind]).select(*cols)
             for kind, (df, cols) in _material_rows(t, with_price=True).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PREORDER_MATERIALS_SQL = """
SELECT 'paper' AS kind, id_paper AS id, name_paper AS name, img_paper AS image, price_paper AS price
FROM paper WHERE delete_up IS NULL AND status_paper = 1
UNION ALL SELECT 'accessories', id_acc, name_acc, img_acc, price_acc FROM accessories
WHERE delete_at IS NULL AND status_acc = 1 AND id_acc <> 0
UNION ALL SELECT 'paper_money', id_pm, name_pm, img_pm, price_pm FROM paper_money
WHERE delete_at IS NULL AND status_paper_money = 1 AND id_pm <> 0
UNION ALL SELECT 'flowers', id_flower, name, url_image, price_flower FROM flowers
WHERE delete_up IS NULL AND status_flowers = 1 AND id_flower <> 0
"""


def material_options(spark: SparkSession, tables) -> DataFrame:
    """Material drop-down lists of the admin forms: every live row, hidden ones and id 0 included."""
    t = ShopTables.of(spark, tables)
    parts = [df.select(*cols) for df, cols in _material_rows(t, with_price=False).values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MATERIAL_OPTIONS_SQL = """
SELECT 'paper' AS kind, id_paper AS id, name_paper AS name, img_paper AS image FROM paper WHERE delete_up IS NULL
UNION ALL SELECT 'accessories', id_acc, name_acc, img_acc FROM accessories WHERE delete_at IS NULL
UNION ALL SELECT 'paper_money', id_pm, name_pm, img_pm FROM paper_money WHERE delete_at IS NULL
UNION ALL SELECT 'flowers', id_flower, name, url_image FROM flowers WHERE delete_up IS NULL
"""


def flower_catalog(spark: SparkSession, tables) -> DataFrame:
    """Every flower row, deleted ones included, flagged live or not.

    The page's 'all' total is the row count; its live list and total are the
    rows with is_live true.
    """
    t = ShopTables.of(spark, tables)
    return t.flowers.withColumn("is_live", F.col("delete_up").isNull())


FLOWER_CATALOG_SQL = "SELECT *, delete_up IS NULL AS is_live FROM flowers"


def flower_home_teaser(spark: SparkSession, tables) -> DataFrame:
    """Four live flowers (id != 0) with the smallest ids, for the home page."""
    t = ShopTables.of(spark, tables)
    return (_live(t.flowers, "delete_up").where(F.col("id_flower") != 0)
            .select("id_flower", "name", "meaning", "url_image").orderBy("id_flower").limit(4))


FLOWER_HOME_TEASER_SQL = """
SELECT id_flower, name, meaning, url_image FROM flowers
WHERE delete_up IS NULL AND id_flower <> 0 ORDER BY id_flower LIMIT 4
"""


def customer_list(spark: SparkSession, tables) -> DataFrame:
    """Live customer accounts (role 0) with contact fields as stored."""
    t = ShopTables.of(spark, tables)
    return (t.user_customers.where(F.col("delete_up").isNull() & (F.col("role") == 0))
            .select("email", F.col("id_uc").alias("id"), "fname", "lname", "nname", "tel"))


CUSTOMER_LIST_SQL = """
SELECT email, id_uc AS id, fname, lname, nname, tel FROM user_customers WHERE delete_up IS NULL AND role = 0
"""
