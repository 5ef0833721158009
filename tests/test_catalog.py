"""Catalog and product-page queries against their SQL statements."""

from __future__ import annotations

import pytest

from posy.plans import catalog as c
from tests.oracle import assert_matches_sql

CASES = [
    (c.facet_row_counts, c.FACET_ROW_COUNTS_SQL),
    (c.catalog_count, c.CATALOG_COUNT_SQL),
    (c.best_sellers_paid, c.BEST_SELLERS_PAID_SQL),
    (c.product_images, c.PRODUCT_IMAGES_SQL),
    (c.product_detail, c.PRODUCT_DETAIL_SQL),
    (c.product_record, c.PRODUCT_RECORD_SQL),
    (c.product_live_images, c.PRODUCT_LIVE_IMAGES_SQL),
    (c.products_per_type, c.PRODUCTS_PER_TYPE_SQL),
    (c.facet_options, c.FACET_OPTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)


def test_best_sellers_count_one_very_large_bill(spark):
    """A thousand bills of one unit each, and one bill of fifty units of another product."""
    from posy.sources.tables import ShopTables
    tables = ShopTables.from_rows(spark, {
        "bunch_flowers": [{"id_bflower": p, "name_code": p, "status_flowers": 1} for p in ("often", "bulk")],
        "image_all": [{"id_image": "i", "id_bflower": "bulk", "url_image": "b.png"}],
        "bill_flower": [{"id_bill_flower": f"b{i}", "status": 1} for i in range(1001)],
        "bill_detail_flower": [{"id_detail_flower": f"l{i}", "bill_id_flower": f"b{i}", "id_bflower": "often", "amount": 1}
                               for i in range(1000)]
        + [{"id_detail_flower": "x", "bill_id_flower": "b1000", "id_bflower": "bulk", "amount": 50}] * 3})
    for query in (c.best_sellers_paid, c.best_sellers_paid_approx):
        assert [(r.id, r.total_sold, r.url_image) for r in query(spark, tables).collect()] == [
            ("often", 1000, None), ("bulk", 50, "b.png")]
