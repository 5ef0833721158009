"""Per-product image summary.

The shop pages pair each product with its images and then filter the pairs,
which multiplies product rows by image rows.  Here the image table is reduced
to one row per product first (a partial-then-final aggregate, so a product
with many images is collapsed before the shuffle), and the page's row counts
and "first image" are derived from the counts.  The summary
is keyed by product id, so joining it to products is a one-to-one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def image_summary(image_all: DataFrame) -> DataFrame:
    """One row per product id that has image rows.

    Columns: id_bflower, n_any (all image rows), n_live (rows with delete_at
    null), live_url (smallest url among live images), any_url (smallest url
    among all images), n_live_url (live images whose url is not null).
    """
    is_live = F.col("delete_at").isNull()
    return (image_all
            .select("id_bflower", "url_image", "delete_at")
            .groupBy("id_bflower")
            .agg(F.count(F.lit(1)).alias("n_any"),
                 F.count(F.when(is_live, F.lit(1))).alias("n_live"),
                 F.min(F.when(is_live, F.col("url_image"))).alias("live_url"),
                 F.min("url_image").alias("any_url"),
                 F.count(F.when(is_live, F.col("url_image"))).alias("n_live_url")))


def keeps_after_image_filter() -> Column:
    """A product survives "pair with images, keep live or missing images".

    True when it has no image rows at all or at least one live image; a product
    whose images are all deleted drops out.  Expects the summary columns.
    """
    return F.col("n_any").isNull() | (F.col("n_live") > 0)


def with_images(products: DataFrame, image_all: DataFrame, key: str = "id_bflower") -> DataFrame:
    """Products left-joined to their image summary (summary columns null if none)."""
    summary = image_summary(image_all).withColumnRenamed("id_bflower", "_img_product")
    return (products.join(summary, products[key] == summary["_img_product"], "left")
            .drop("_img_product"))

