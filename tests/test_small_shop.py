"""Page and dashboard queries over a small made-up shop, with every figure worked out by hand."""

from __future__ import annotations

import pytest

from posy.plans import catalog as c
from posy.plans import orders as o
from tests.shop_small import JANUARY, MARCH, small_shop

A, B = ("a", "A", 10, "a1"), ("b", "B", 20, None)  # all images of product c are deleted, product d is hidden

EXPECTED = {
    c.storefront_catalog: [A, B],
    c.catalog_home: [A, B],
    c.catalog_related: [("a", "A", 10, "a0"), B, ("c", "C", 30, "c0")],
    c.catalog_by_occasion: [(2, *A), (2, *B)],
    c.catalog_by_size: [(3, *A), (3, *B)],
    c.catalog_by_type: [(1, *A)],  # b has no type
    c.best_sellers: [(*A, 16), (*B, 2)],  # eight units of a, once for each of its two images
    c.best_seller_row_count: [(8,)],
    c.product_components: [("a", "A", "a1", 10, None, None, "Rose", None), ("b", "B", None, 20, None, None, "Rose", None)],
    o.order_kpis: [(3, 2, 59, 1)],
    o.preorder_kpis: [(1, 0, 21, 1)],
    o.revenue_by_month_products: [("2024-01", 40), ("2024-03", 50)],
    o.revenue_by_month_custom: [("2024-03", 21)],
    o.revenue_total_products: [(3, 90)],
    o.revenue_total_custom: [(1, 21)],
    o.monthly_revenue_by_kind: [("2024-01", 40, None), ("2024-03", 50, 21)],
    o.admin_dashboard: [("active_months", 2, None), ("bill_totals", 4, 130), ("revenue_by_month_custom", 1, 21),
                        ("revenue_by_month_products", 2, 90), ("revenue_total_custom", 1, 21),
                        ("revenue_total_products", 1, 90), ("units_per_product", 4, 13)],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_figures(spark, query):
    assert sorted(map(tuple, query(spark, small_shop(spark)).collect()), key=str) == sorted(EXPECTED[query], key=str)


# Wide rows, without their null columns.  Bills "sent" and "done" go to Bo's address.
ANN, BO = {"fname": "Ann", "lname": "Lee"}, {"fname": "Bo", "zip_code": "10110"}
STOCK = {"available": 4, "amount": 9, "id_flower": 5}  # nine roses, two for each bouquet
WIDE = {
    # Deleted lines count in a bill's total: "done" is 3 x 7 + 1 x 9.
    o.bill_totals: [{"id_bill": "new", "total": 10, **ANN}, {"id_bill": "sent", "total": 40, "txt_send": "home", **ANN},
                    {"id_bill": "done", "total": 30, "txt_send": "home", **ANN}, {"id_bill": "off", "total": 50, **ANN}],
    o.order_list: [{"id": "new", "send_state": 0, "total": 10, "amount": 1, "create_up": JANUARY},
                   {"id": "sent", "send_state": 1, "total": 40, "amount": 3, "create_up": JANUARY, "id_send_flowers": "home", **BO},
                   {"id": "done", "send_state": 2, "total": 9, "amount": 1, "create_up": MARCH, "id_send_flowers": "home", **BO},
                   {"id": "off", "send_state": 4, "total": 50, "amount": 5, "create_up": MARCH}],
    o.preorder_list: [{"id_detail_flower": "l4", "id": "done", "id_df": "x", "send_state": 2, "price": 7, "amount": 3,
                       "flower_name": "Rose", **BO}],
    # Product b has no image, so its line isn't shown.
    o.order_tracking: [{"user_id": "u", "id": i, "name": "A", "price": 10, "status_send": state, "quantity": n, "image": "a1", "date": date,
                        **address} for i, state, n, date, address in (("l1", 0, 1, JANUARY, {}), ("l2", 1, 2, JANUARY, BO), ("l5", 4, 5, MARCH, {}))],
    o.preorder_tracking: [{"user_id": "u", "id": "l4", "price": 7, "status_send": 2, "quantity": 3, "date": MARCH, "id_flower": 5,
                           "flower_name": "Rose", **BO}],
    c.product_admin_list: [{"id": "a", "name": "A", "image": "a1", "status": 1, "price": 10, **STOCK},
                           {"id": "b", "name": "B", "status": 1, "price": 20, **STOCK}, {"id": "d", "name": "D", "status": 0, "price": 40, **STOCK}],
}


@pytest.mark.parametrize("query", WIDE, ids=lambda q: q.__name__)
def test_wide_rows(spark, query):
    got = [{k: v for k, v in row.asDict().items() if v is not None} for row in query(spark, small_shop(spark)).collect()]
    assert sorted(got, key=_id) == sorted(WIDE[query], key=_id)


def _id(row: dict) -> str:
    return str(row.get("id_bill") or row["id"])
