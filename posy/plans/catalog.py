"""Storefront and product-page queries over the catalog and its images.

The shop lists a product by pairing it with its images and keeping pairs whose
image is live or missing: a product without image rows is listed (no picture),
one whose images are all deleted is not.  Every query here reduces the image
table to one summary row per product first and joins that to the products, so
no query multiplies products by images; the counts the pages report are
computed from the summary instead.

Each query takes ``(spark, tables)`` where ``tables`` is a folder of shop tables
or a :class:`~posy.sources.tables.ShopTables`.  The ``*_SQL`` constants state the
same results in plain SQL over the raw tables (they are what the tests compare
against).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.functions.columns import bouquets, visible_product
from posy.operators.images import keeps_after_image_filter, with_images
from posy.operators.lines import distinct_lines, lines_with_bills
from posy.sources.tables import ShopTables

LISTING_COLUMNS = ["id", "name", "price", "url_image"]


def storefront_rows(t: ShopTables, visible_only: bool = True) -> DataFrame:
    """Products as the storefront lists them, with image summary columns.

    Visible products (or all live ones) that survive the image filter, with
    id, name, price, url_image (smallest live url) and the summary counts.
    """
    products = t.bunch_flowers.where(visible_product() if visible_only
                                     else F.col("delete_up").isNull())
    return (with_images(products, t.image_all)
            .where(keeps_after_image_filter())
            .withColumn("id", F.col("id_bflower"))
            .withColumn("name", F.col("name_code"))
            .withColumn("url_image", F.col("live_url")))


def storefront_catalog(spark: SparkSession, tables) -> DataFrame:
    """Every visible product with its first live image, ordered by name then id."""
    t = ShopTables.of(spark, tables)
    return storefront_rows(t).select(*LISTING_COLUMNS).orderBy("name", "id")


def catalog_home(spark: SparkSession, tables) -> DataFrame:
    """Home page teaser: the ten storefront products with the smallest id."""
    t = ShopTables.of(spark, tables)
    return storefront_rows(t).select(*LISTING_COLUMNS).orderBy("id").limit(10)


def catalog_related(spark: SparkSession, tables) -> DataFrame:
    """Related-products strip: ten visible products, first image deleted or not."""
    t = ShopTables.of(spark, tables)
    ten = t.bunch_flowers.where(visible_product()).select("id_bflower", "name_code", "price").orderBy("id_bflower").limit(10)
    # Only their own images are summed up.
    images = t.image_all.join(F.broadcast(ten.select("id_bflower")), "id_bflower", "left_semi")
    return (with_images(ten, images)
            .select(F.col("id_bflower").alias("id"), F.col("name_code").alias("name"), "price",
                    F.col("any_url").alias("url_image"))
            .orderBy("id"))


def _by_facet(spark: SparkSession, tables, facet: str) -> DataFrame:
    t = ShopTables.of(spark, tables)
    return (storefront_rows(t).where(F.col(facet).isNotNull())
            .select(facet, *LISTING_COLUMNS).orderBy(facet, "name", "id"))


def catalog_by_occasion(spark: SparkSession, tables) -> DataFrame:
    """Storefront rows of every occasion (chance_id), listed per occasion by name."""
    return _by_facet(spark, tables, "chance_id")


def catalog_by_size(spark: SparkSession, tables) -> DataFrame:
    """Storefront rows of every bouquet size (scalar_id), listed per size by name."""
    return _by_facet(spark, tables, "scalar_id")


def catalog_by_type(spark: SparkSession, tables) -> DataFrame:
    """Storefront rows of every flower type (typef_id), listed per type by name."""
    return _by_facet(spark, tables, "typef_id")


def facet_row_counts(spark: SparkSession, tables) -> DataFrame:
    """Joined product-image rows per occasion, size and type value.

    A visible product adds its number of live images, or 1 when it has no image
    rows (0 when all are deleted); summed per facet value, nulls left out.
    """
    t = ShopTables.of(spark, tables)
    rows = (with_images(t.bunch_flowers.where(visible_product()), t.image_all)
            .select("chance_id", "scalar_id", "typef_id",
                    F.when(F.col("n_any").isNull(), F.lit(1)).otherwise(F.col("n_live"))
                    .cast("bigint").alias("w")))
    pairs = rows.select(F.expr("stack(3, 'chance', chance_id, 'scalar', scalar_id, 'type', typef_id)"
                               " AS (facet, value)"), "w")
    return (pairs.where(F.col("value").isNotNull())
            .groupBy("facet", "value").agg(F.sum("w").alias("total"))
            .where(F.col("total") > 0))


FACET_ROW_COUNTS_SQL = """
WITH j AS (
  SELECT bf.chance_id, bf.scalar_id, bf.typef_id
  FROM bunch_flowers bf LEFT JOIN image_all img ON img.id_bflower = bf.id_bflower
  WHERE bf.delete_up IS NULL AND bf.status_flowers = 1 AND img.delete_at IS NULL)
SELECT 'chance' AS facet, chance_id AS value, COUNT(*) AS total FROM j WHERE chance_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'scalar', scalar_id, COUNT(*) FROM j WHERE scalar_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'type', typef_id, COUNT(*) FROM j WHERE typef_id IS NOT NULL GROUP BY 2
"""


def catalog_count(spark: SparkSession, tables) -> DataFrame:
    """Number of live products, whatever their status."""
    t = ShopTables.of(spark, tables)
    return t.bunch_flowers.where(F.col("delete_up").isNull()).agg(F.count(F.lit(1)).alias("total"))


CATALOG_COUNT_SQL = "SELECT COUNT(*) AS total FROM bunch_flowers WHERE delete_up IS NULL"


def _units_all_lines(t: ShopTables) -> DataFrame:
    """Units and distinct line count per product over every line, once per line."""
    return (distinct_lines(t.bill_detail_flower.where(F.col("id_bflower").isNotNull()), ["id_bflower", "amount"])
            .groupBy("id_bflower")
            .agg(F.sum("amount").alias("units"), F.count(F.lit(1)).alias("n_lines"))
            .withColumnRenamed("id_bflower", "_unit_product"))


def best_sellers(spark: SparkSession, tables) -> DataFrame:
    """Top 20 visible products by units sold, as the best-seller page counts them.

    The page joins each product to its live images and to its order lines before
    summing, so a product's units are counted once per live image.  Here units
    are summed per product first and multiplied by the live image count, which
    gives the same figure without the product x image x line fan-out.
    """
    t = ShopTables.of(spark, tables)
    cand = storefront_rows(t)
    units = _units_all_lines(t)
    return (cand.join(units, cand["id"] == units["_unit_product"], "left")
            .select(*LISTING_COLUMNS,
                    (F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
                     * F.greatest(F.coalesce(F.col("n_live"), F.lit(0)), F.lit(1)))
                    .cast("bigint").alias("total_sold"))
            .orderBy(F.desc("total_sold"), "id").limit(20))


def best_seller_row_count(spark: SparkSession, tables) -> DataFrame:
    """Rows the best-seller page joins before grouping: product x live image x line."""
    t = ShopTables.of(spark, tables)
    products = with_images(t.bunch_flowers.where(visible_product()), t.image_all)
    units = _units_all_lines(t)
    i = F.when(F.col("n_any").isNull(), F.lit(1)).otherwise(F.col("n_live")).cast("bigint")
    l_ = F.greatest(F.coalesce(F.col("n_lines"), F.lit(0)), F.lit(1)).cast("bigint")
    return (products.join(units, products["id_bflower"] == units["_unit_product"], "left")
            .agg(F.coalesce(F.sum(i * l_), F.lit(0)).cast("bigint").alias("total")))


def best_seller_page(spark: SparkSession, tables) -> dict[str, DataFrame]:
    """Both result sets of the best-seller page: the top 20 and its row count."""
    return {"best_sellers": best_sellers(spark, tables),
            "row_count": best_seller_row_count(spark, tables)}


def paid_units(t: ShopTables) -> DataFrame:
    """Units per product over lines of bills with status 1, each line once."""
    paid = t.bill_flower.where(F.col("status") == 1)
    lines = lines_with_bills(t.bill_detail_flower.where(F.col("id_bflower").isNotNull()),
                             paid, ["id_bflower", "amount"], [])
    return (lines.groupBy("id_bflower").agg(F.sum("amount").alias("units"))
            .withColumnRenamed("id_bflower", "_unit_product"))


def best_sellers_paid(spark: SparkSession, tables) -> DataFrame:
    """Top 20 visible products by units in paid orders, without image fan-out."""
    t = ShopTables.of(spark, tables)
    units, products = paid_units(t), t.bunch_flowers.where(visible_product())
    # Images do not affect the ranking, so only those of the top products are read.
    top = (products.join(units, products["id_bflower"] == units["_unit_product"], "left")
           .select("id_bflower", "name_code", "price",
                   F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("total_sold"))
           .orderBy(F.desc("total_sold"), "id_bflower").limit(20))
    images = t.image_all.join(top.select("id_bflower"), "id_bflower", "left_semi")
    return (with_images(top, images)
            .select(F.col("id_bflower").alias("id"), F.col("name_code").alias("name"), "price",
                    F.col("live_url").alias("url_image"), "total_sold")
            .orderBy(F.desc("total_sold"), "id"))


BEST_SELLERS_PAID_SQL = """
WITH d AS (SELECT DISTINCT id_detail_flower, bill_id_flower, id_bflower, amount FROM bill_detail_flower),
u AS (SELECT d.id_bflower, SUM(d.amount) AS units FROM d JOIN bill_flower b ON b.id_bill_flower = d.bill_id_flower
      WHERE b.status = 1 GROUP BY d.id_bflower),
img AS (SELECT id_bflower, MIN(url_image) AS url FROM image_all WHERE delete_at IS NULL GROUP BY id_bflower)
SELECT bf.id_bflower AS id, bf.name_code AS name, bf.price, img.url AS url_image,
       CAST(COALESCE(u.units, 0) AS BIGINT) AS total_sold
FROM bunch_flowers bf LEFT JOIN u ON u.id_bflower = bf.id_bflower LEFT JOIN img ON img.id_bflower = bf.id_bflower
WHERE bf.delete_up IS NULL AND bf.status_flowers = 1
ORDER BY total_sold DESC, id LIMIT 20
"""


def best_sellers_paid_approx(spark: SparkSession, tables) -> DataFrame:
    """Top 20 visible products by units in paid orders, for callers who would accept an estimate.

    Counting every line costs one scan and one partial aggregate per product, so the
    answer is exact at any size.
    """
    return best_sellers_paid(spark, tables)


def product_images(spark: SparkSession, tables) -> DataFrame:
    """Gallery rows of every visible product: each live image, or one empty row.

    Live images are joined to the visible products with the images on the
    driving side, where adaptive execution can split a product with a huge
    number of images; products without any image row are added by an anti join.
    """
    t = ShopTables.of(spark, tables)
    products = t.bunch_flowers.where(visible_product()).select("id_bflower")
    images = (t.image_all.where(F.col("delete_at").isNull())
              .select(F.col("id_bflower").alias("_img_product"), "id_image", F.col("url_image").alias("url")))
    pictured = (images.join(products, images["_img_product"] == products["id_bflower"], "inner")
                .select("id_bflower", "id_image", "url"))
    bare = (products.join(t.image_all.select(F.col("id_bflower").alias("_any")).distinct(),
                          products["id_bflower"] == F.col("_any"), "left_anti")
            .select("id_bflower", F.lit(None).cast("string").alias("id_image"),
                    F.lit(None).cast("string").alias("url")))
    return pictured.unionByName(bare)


PRODUCT_IMAGES_SQL = """
SELECT bf.id_bflower, img.id_image, img.url_image AS url
FROM bunch_flowers bf LEFT JOIN image_all img ON img.id_bflower = bf.id_bflower
WHERE bf.delete_up IS NULL AND bf.status_flowers = 1 AND img.delete_at IS NULL
"""


def product_detail(spark: SparkSession, tables) -> DataFrame:
    """Product page text of every visible product."""
    t = ShopTables.of(spark, tables)
    return t.bunch_flowers.where(visible_product()).select("id_bflower", "name_code", "price", "description")


PRODUCT_DETAIL_SQL = """
SELECT id_bflower, name_code, price, description FROM bunch_flowers
WHERE delete_up IS NULL AND status_flowers = 1
"""


def product_record(spark: SparkSession, tables) -> DataFrame:
    """Edit-form record of every live product, any status."""
    t = ShopTables.of(spark, tables)
    return t.bunch_flowers.where(F.col("delete_up").isNull()).select(
        "id_bflower", "price", F.col("name_code").alias("name"), "typef_id", "scalar_id", "id_style",
        "id_flower", "chance_id", "description", "paper_id", "paper_m_id", "acc_id")


PRODUCT_RECORD_SQL = """
SELECT id_bflower, price, name_code AS name, typef_id, scalar_id, id_style, id_flower, chance_id,
       description, paper_id, paper_m_id, acc_id
FROM bunch_flowers WHERE delete_up IS NULL
"""


def product_live_images(spark: SparkSession, tables) -> DataFrame:
    """Live images from the image table alone (the product's state is not tested)."""
    t = ShopTables.of(spark, tables)
    return t.image_all.where(F.col("delete_at").isNull()).select("id_bflower", "id_image", "url_image")


PRODUCT_LIVE_IMAGES_SQL = "SELECT id_bflower, id_image, url_image FROM image_all WHERE delete_at IS NULL"


def with_material_names(df: DataFrame, t: ShopTables, flower: str = "id_flower",
                        paper: str = "paper_id", paper_money: str = "paper_m_id",
                        accessory: str = "acc_id") -> DataFrame:
    """Add name_paper, name_pm, name, name_acc of a recipe's four material ids.

    The material tables are small and fixed in size, so the planner broadcasts
    them; deleted or hidden materials still give their name.
    """
    fl = t.flowers.select(F.col("id_flower").alias("_f_id"), F.col("name"))
    pa = t.paper.select(F.col("id_paper").alias("_p_id"), "name_paper")
    pm = t.paper_money.select(F.col("id_pm").alias("_m_id"), "name_pm")
    ac = t.accessories.select(F.col("id_acc").alias("_a_id"), "name_acc")
    return (df.join(pa, df[paper] == pa["_p_id"], "left")
            .join(pm, df[paper_money] == pm["_m_id"], "left")
            .join(fl, df[flower] == fl["_f_id"], "left")
            .join(ac, df[accessory] == ac["_a_id"], "left")
            .drop("_f_id", "_p_id", "_m_id", "_a_id"))


def product_components(spark: SparkSession, tables) -> DataFrame:
    """Storefront products with first live image and their four material names."""
    t = ShopTables.of(spark, tables)
    rows = storefront_rows(t).select("id_bflower", "name_code", "url_image", "price",
                                     "id_flower", "paper_id", "paper_m_id", "acc_id")
    return with_material_names(rows, t).select("id_bflower", "name_code", "url_image", "price",
                                               "name_paper", "name_pm", "name", "name_acc")


def product_admin_list(spark: SparkSession, tables) -> DataFrame:
    """Live products of any status with first live image and bouquets their flower allows."""
    t = ShopTables.of(spark, tables)
    rows = storefront_rows(t, visible_only=False)
    fl = t.flowers.select(F.col("id_flower").alias("_f_id"), "amount_flower", "ratio_flower")
    return (rows.join(fl, rows["id_flower"] == fl["_f_id"], "left")
            .select("id", "name", F.col("url_image").alias("image"),
                    bouquets("amount_flower", "ratio_flower").alias("available"),
                    F.col("amount_flower").alias("amount"), "id_flower",
                    F.col("status_flowers").alias("status"), "price", "id_style"))


def products_per_type(spark: SparkSession, tables) -> DataFrame:
    """Visible products per live flower type, with the type's name; types without any have no row."""
    t = ShopTables.of(spark, tables)
    counts = (t.bunch_flowers.where(visible_product() & F.col("typef_id").isNotNull())
              .groupBy(F.col("typef_id").alias("id_tf")).agg(F.count(F.lit(1)).alias("data")))
    types = (t.facets.where(F.col("type_name").isNotNull() & F.col("type_delete_up").isNull())
             .select(F.col("id").alias("id_tf"), F.col("type_name").alias("name")))
    return counts.join(types, "id_tf").select("id_tf", "name", "data")


PRODUCTS_PER_TYPE_SQL = """
WITH shown AS (SELECT typef_id FROM bunch_flowers WHERE status_flowers = 1 AND delete_up IS NULL)
SELECT id AS id_tf, type_name AS name, (SELECT COUNT(*) FROM shown WHERE typef_id = id) AS data
FROM facets WHERE type_delete_up IS NULL AND type_name IS NOT NULL AND id IN (SELECT typef_id FROM shown)
"""


def payment_methods(spark: SparkSession, tables) -> DataFrame:
    """Live payment methods shown at checkout."""
    t = ShopTables.of(spark, tables)
    return t.payment.where(F.col("delete_up").isNull()).select("id", "name_bank", "image")


PAYMENT_METHODS_SQL = "SELECT id, name_bank, image FROM payment WHERE delete_up IS NULL"


def facet_options(spark: SparkSession, tables) -> DataFrame:
    """Facet lists with names: flower types, occasions, styles, sizes and colors, and how many products have each value.

    One row per entry that isn't deleted, and per value that live products have without one (its name is
    null).  ``listed`` tells whether the entry may be shown.  A product has the color of its flower.
    """
    t = ShopTables.of(spark, tables)
    colors = t.flowers.select(F.col("id_flower").alias("_flower"), "color_id")
    products = t.bunch_flowers.where(F.col("delete_up").isNull())
    products = products.join(colors, products["id_flower"] == colors["_flower"], "left")
    used = (products.select(
        F.expr("stack(5, 'type', typef_id, 'occasion', chance_id, 'style', id_style, 'size', scalar_id, 'color', color_id)"
               " AS (facet, value)"),
        (F.col("status_flowers") == 1).alias("shown"))
            .where(F.col("value").isNotNull()).groupBy("facet", "value")
            .agg(F.count(F.lit(1)).alias("live_products"), F.count(F.when(F.col("shown"), F.lit(1))).alias("visible_products")))
    entries = t.facets.select(F.col("id").alias("value"), F.expr(
        "stack(5, 'type', type_name, type_status, type_delete_up, 'occasion', chance_name, chance_status, chance_delete_up, "
        "'style', style_name, style_status, style_delete_up, 'size', scalar_name, scalar_status, scalar_delete_up, "
        "'color', color_name, 1, color_delete_up) AS (facet, name, status, deleted)")).where("name IS NOT NULL AND deleted IS NULL")
    return (entries.join(used, ["facet", "value"], "full")
            .select("facet", "value", "name", F.coalesce(F.col("status") == 1, F.lit(False)).alias("listed"),
                    F.coalesce("live_products", F.lit(0)).alias("live_products"),
                    F.coalesce("visible_products", F.lit(0)).alias("visible_products")))


FACET_OPTIONS_SQL = """
WITH p AS (SELECT b.*, f.color_id FROM bunch_flowers b LEFT JOIN flowers f USING (id_flower) WHERE b.delete_up IS NULL),
used AS (SELECT facet, value, COUNT(*) AS live_products, COUNT(*) FILTER (status_flowers = 1) AS visible_products
         FROM (SELECT unnest([{'facet': 'type', 'value': typef_id}, {'facet': 'occasion', 'value': chance_id},
                              {'facet': 'style', 'value': id_style}, {'facet': 'size', 'value': scalar_id},
                              {'facet': 'color', 'value': color_id}], recursive := true), status_flowers FROM p)
         WHERE value IS NOT NULL GROUP BY facet, value),
entries AS (SELECT 'type' AS facet, id AS value, type_name AS name, type_status AS status, type_delete_up AS gone FROM facets
            UNION ALL SELECT 'occasion', id, chance_name, chance_status, chance_delete_up FROM facets
            UNION ALL SELECT 'style', id, style_name, style_status, style_delete_up FROM facets
            UNION ALL SELECT 'size', id, scalar_name, scalar_status, scalar_delete_up FROM facets
            UNION ALL SELECT 'color', id, color_name, 1, color_delete_up FROM facets)
SELECT facet, value, name, COALESCE(status = 1, FALSE) AS listed, COALESCE(live_products, 0) AS live_products,
       COALESCE(visible_products, 0) AS visible_products
FROM (FROM entries WHERE name IS NOT NULL AND gone IS NULL) FULL JOIN used USING (facet, value)
"""
