"""Material, flower and customer lists against their SQL statements."""

from __future__ import annotations

import pytest

from posy.plans import materials as m
from tests.oracle import assert_matches_sql

CASES = [
    (m.stock_tiers_flowers, m.STOCK_TIERS_FLOWERS_SQL),
    (m.stock_tiers_paper, m.STOCK_TIERS_PAPER_SQL),
    (m.stock_tiers_paper_money, m.STOCK_TIERS_PAPER_MONEY_SQL),
    (m.stock_tiers_accessories, m.STOCK_TIERS_ACCESSORIES_SQL),
    (m.stock_tiers_products, m.STOCK_TIERS_PRODUCTS_SQL),
    (m.flowers_available, m.FLOWERS_AVAILABLE_SQL),
    (m.paper_available, m.PAPER_AVAILABLE_SQL),
    (m.paper_money_available, m.PAPER_MONEY_AVAILABLE_SQL),
    (m.accessories_list, m.ACCESSORIES_LIST_SQL),
    (m.preorder_materials, m.PREORDER_MATERIALS_SQL),
    (m.material_options, m.MATERIAL_OPTIONS_SQL),
    (m.flower_catalog, m.FLOWER_CATALOG_SQL),
    (m.flower_home_teaser, m.FLOWER_HOME_TEASER_SQL),
    (m.customer_list, m.CUSTOMER_LIST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)


def test_empty_tiers_give_zero_total_and_null_sums(spark):
    from posy.sources.tables import ShopTables
    t = ShopTables.from_rows(spark, {})
    row = m.stock_tiers_flowers(spark, t).collect()[0]
    assert tuple(row) == (0, None, None, None)


def test_ratio_zero_and_negative_stock_fall_in_no_tier(spark):
    from posy.sources.tables import ShopTables
    rows = [
        {"id_flower": 0, "amount_flower": 9, "ratio_flower": 1},      # the "none" row: left out
        {"id_flower": 1, "amount_flower": 9, "ratio_flower": 0},      # ratio 0: only in total
        {"id_flower": 2, "amount_flower": -4, "ratio_flower": 2},     # negative: only in total
        {"id_flower": 3, "amount_flower": 8, "ratio_flower": 2},      # 4 bouquets: available
        {"id_flower": 4, "amount_flower": 7, "ratio_flower": 2},      # 3: almost
        {"id_flower": 5, "amount_flower": 1, "ratio_flower": 2},      # 0: sold out
    ]
    t = ShopTables.from_rows(spark, {"flowers": rows})
    assert tuple(m.stock_tiers_flowers(spark, t).collect()[0]) == (5, 1, 1, 1)
    avail = {r.id_flower: r.available for r in m.flowers_available(spark, t).collect()}
    assert avail == {1: None, 2: -2, 3: 4, 4: 3, 5: 0}
