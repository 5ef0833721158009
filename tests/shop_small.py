"""A made-up shop of four products and five bills, small enough to work out every figure by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from posy.sources.tables import ShopTables

GONE, JANUARY, MARCH = dt.datetime(2024, 6, 1), dt.datetime(2024, 1, 9), dt.datetime(2024, 3, 2)


def small_shop(spark) -> ShopTables:
    def product(key, price, **more):
        return {"id_bflower": key, "name_code": key.upper(), "price": Decimal(price), "status_flowers": 1, "typef_id": 1,
                "chance_id": 2, "scalar_id": 3, "id_flower": 5, **more}

    def image(key, of, url, deleted=None):
        return {"id_image": key, "id_bflower": of, "url_image": url, "delete_at": deleted}

    def bill(key, status, sent, created, deleted=None):
        return {"id_bill_flower": key, "status": status, "status_send": sent, "create_up": created, "delete_up": deleted,
                "user_customers_id": "u", "send_flowers_id": "home" if sent in (1, 2) else None}

    def line(key, of, amount, price, product=None, bundle=None, deleted=None):
        return {"id_detail_flower": key, "bill_id_flower": of, "id_bflower": product, "id_create_bflower": bundle,
                "amount": amount, "price": Decimal(price), "delete_up": deleted}

    return ShopTables.from_rows(spark, {
        "bunch_flowers": [product("a", 10), product("b", 20, typef_id=None), product("c", 30),
                          product("d", 40, status_flowers=0)],
        "image_all": [image("1", "a", "a2"), image("2", "a", "a1"), image("3", "a", "a0", GONE), image("4", "c", "c0", GONE)],
        "flowers": [{"id_flower": 5, "name": "Rose", "amount_flower": 9, "ratio_flower": 2}],
        "detail_flowers": [{"id_df": "x", "flower_id": 5}],
        "user_customers": [{"id_uc": "u", "fname": "Ann", "lname": "Lee"}],
        "send_flowers": [{"id_send_flowers": "home", "fname": "Bo", "zip_code": "10110"}],
        "bill_flower": [bill("new", 1, 0, JANUARY), bill("sent", 1, 1, JANUARY), bill("done", 1, 2, MARCH),
                        bill("off", 1, 4, MARCH), bill("cart", 0, None, MARCH)],
        "bill_detail_flower": [line("l1", "new", 1, 10, "a"), line("l2", "sent", 2, 10, "a"), line("l2", "sent", 2, 10, "a"),
                               line("l3", "sent", 1, 20, "b"), line("l4", "done", 3, 7, bundle="x"),
                               line("l5", "off", 5, 10, "a"), line("l6", "cart", 4, 30, "c"),
                               line("l7", "done", 1, 9, "b", deleted=GONE)]})
