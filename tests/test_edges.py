"""Hand-made tiny tables for the rules that change results, with expected rows written out."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from posy.jobs import QUERIES
from posy.plans import accounts, carts, catalog, fulfilment, orders
from posy.sources.tables import ShopTables

GONE = dt.datetime(2024, 5, 1)
T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def img(i, product, url, deleted=None):
    return {"id_image": i, "id_bflower": product, "url_image": url, "delete_at": deleted}


def product(pid, name, price="10.00", status=1, deleted=None, **kw):
    return {"id_bflower": pid, "name_code": name, "price": Decimal(price), "status_flowers": status,
            "delete_up": deleted, **kw}


def line(lid, bill, prod=None, amount=1, price="10.00", deleted=None, bundle=None, text=None):
    return {"id_detail_flower": lid, "bill_id_flower": bill, "id_bflower": prod, "id_create_bflower": bundle,
            "amount": amount, "price": Decimal(price), "txt_send_flower": text, "delete_up": deleted}


def bill(bid, user="u1", status=1, send=1, deleted=None, created=T0):
    return {"id_bill_flower": bid, "txt_id_order": "ORD" + bid, "user_customers_id": user, "status": status,
            "status_send": send, "create_up": created, "delete_up": deleted}


@pytest.fixture(scope="module")
def shop(spark):
    return ShopTables.from_rows(spark, {
        "bunch_flowers": [
            product("p1", "Rose", id_flower=1, paper_id=0, paper_m_id=None, acc_id=7),
            product("p2", "Lily"),                       # no image rows
            product("p3", "Tulip"),                      # every image deleted
            product("p4", "Hidden", status=0),
            product("p5", "Gone", deleted=GONE),
        ],
        "image_all": [
            img("i1", "p1", "/b.png"), img("i2", "p1", "/a.png"), img("i3", "p1", "/0.png", GONE),
            img("i4", "p3", "/c.png", GONE), img("i5", "nobody", "/z.png"),
        ],
        "bill_flower": [bill("b1"), bill("b2"), bill("b3", send=None), bill("b4", status=0, send=None)],
        "bill_detail_flower": [
            line("l1", "b1", "p1", 2), line("l1", "b1", "p1", 2),          # delivered twice
            line("l2", "b2", "p2", 5, deleted=GONE),                       # deleted line
            line("l3", "b2", "p3", 7),
            line("l4", "b4", "p1", 1),                                     # open cart line
        ],
        "flowers": [{"id_flower": 1, "name": "rose", "meaning": "love", "amount_flower": 3, "ratio_flower": 2,
                     "price_flower": Decimal("1.00"), "url_image": "/f1", "status_flowers": 1}],
    })


def test_storefront_keeps_imageless_and_drops_all_deleted(spark, shop):
    got = {r.id: r.url_image for r in catalog.storefront_catalog(spark, shop).collect()}
    assert got == {"p1": "/a.png", "p2": None}


def test_related_strip_uses_deleted_images_too(spark, shop):
    got = {r.id: r.url_image for r in catalog.catalog_related(spark, shop).collect()}
    assert got == {"p1": "/0.png", "p2": None, "p3": "/c.png"}


def test_best_sellers_count_units_once_per_live_image(spark, shop):
    got = [(r.id, r.total_sold) for r in catalog.best_sellers(spark, shop).collect()]
    # p1: 2 + 1 units (the copy of l1 counts once, the open cart line counts) x 2 live images;
    # p2: 5 (a deleted line still counts) x 1.
    assert got == [("p1", 6), ("p2", 5)]
    assert catalog.best_seller_row_count(spark, shop).collect()[0].total == 2 * 2 + 1 * 1


def test_paid_best_sellers_has_no_image_fan_out(spark, shop):
    got = [(r.id, r.total_sold) for r in catalog.best_sellers_paid(spark, shop).collect()]
    assert got == [("p3", 7), ("p2", 5), ("p1", 2)]


def test_facet_counts_follow_image_rows(spark):
    t = ShopTables.from_rows(spark, {
        "bunch_flowers": [product("a", "A", chance_id=1), product("b", "B", chance_id=1),
                          product("c", "C", chance_id=2)],
        "image_all": [img("1", "a", "/1"), img("2", "a", "/2"), img("3", "c", "/3", GONE)],
    })
    got = {(r.facet, r.value): r.total for r in catalog.facet_row_counts(spark, t).collect()}
    assert got == {("chance", 1): 3}


def test_bill_totals_keep_lineless_bills_with_null_total(spark, shop):
    got = {r.id_bill: r.total for r in orders.bill_totals(spark, shop).collect()}
    assert got == {"b1": Decimal("20.00"), "b2": Decimal("120.00"), "b3": None}


def test_order_kpis_leave_out_null_send_state(spark, shop):
    row = orders.order_kpis(spark, shop).collect()[0]
    assert (row.total, row.total_available, row.total_sold_out) == (2, 2, 0)


def test_units_per_product_zero_fill_and_live_lines_only(spark, shop):
    got = {r.id_bflower: r.total_amount for r in orders.units_per_product(spark, shop).collect()}
    assert got == {"p1": 3, "p2": 0, "p3": 7, "p4": 0}


def test_open_cart_uses_current_price_and_first_live_image(spark, shop):
    rows = orders.open_carts(spark, shop).collect()
    assert [(r.id, r.price, r.image, r.quantity) for r in rows] == [("l4", Decimal("10.00"), "/a.png", 1)]


def test_bill_lines_picks_smallest_line_id_per_name(spark):
    t = ShopTables.from_rows(spark, {
        "bunch_flowers": [product("x", "Same"), product("y", "Same")],
        "image_all": [img("1", "y", "/y.png")],
        "bill_detail_flower": [line("m2", "b", "x", 3, text="second"), line("m1", "b", "y", 4, text=None)],
    })
    rows = orders.bill_lines(spark, t).collect()
    assert [(r.id, r.amount, r.txt_send_flower, r.url_image) for r in rows] == [("m1", 4, None, "/y.png")]


def _request(rid, route, body, at, user=None):
    return {"request_id": rid, "received_at": at, "route": route, "user_id": user,
            "body": body if isinstance(body, str) else json.dumps(body)}


def test_cart_adds_sum_per_key_and_open_missing_carts(spark, shop):
    at = [T0 + dt.timedelta(minutes=i) for i in range(6)]
    reqs = [
        _request(1, "/add_cart", {"id_bflower": "p1", "amount": 2, "user_id": "u1", "price": 9, "txt_send": "a"}, at[1]),
        _request(2, "/add_cart", {"id_bflower": "p1", "amount": "3", "user_id": "u1", "price": 8}, at[2]),
        _request(2, "/add_cart", {"id_bflower": "p1", "amount": "3", "user_id": "u1", "price": 8}, at[2]),
        _request(3, "/add_cart", {"id_bflower": "p9", "amount": 1, "user_id": "u2", "price": "450.00",
                                  "txt_send": "hi"}, at[4]),
        _request(4, "/add_cart", {"id_bflower": "p9", "amount": 4, "user_id": "u2", "price": 1}, at[3]),
        _request(5, "/add_cart", {"id_bflower": "p9", "amount": 0, "user_id": "u2"}, at[5]),     # amount 0
        _request(6, "/add_cart", '{"id_bflower": "p9", "amount": 1, "user_id"', at[5]),        # cut off
    ]
    t = shop.with_tables(shop_requests=ShopTables.from_rows(spark, {"shop_requests": reqs}).shop_requests)
    got = {(r.user_id, r.id_bflower): (r.amount, r.price, r.txt_send_flower, r.created_bill)
           for r in carts.cart_add_batch(spark, t).collect()}
    assert got == {
        ("u1", "p1"): (1 + 2 + 3, Decimal("10.00"), None, False),     # existing line l4 keeps its price, text
        ("u2", "p9"): (5, Decimal("1.00"), None, True),               # earliest by received_at is request 4
    }


def test_sign_up_reuses_emails_of_deleted_accounts_only(spark):
    # Addresses are made up for the test.
    users = [{"id_uc": "a", "email": "Old@Shop.example ", "fname": "x", "lname": "y", "role": 0, "delete_up": GONE},
             {"id_uc": "b", "email": "live@shop.example", "fname": "x", "lname": "y", "role": 0}]
    reqs = [_request(1, "/register", {"email": " old@shop.example", "fname": "N"}, T0),
            _request(2, "/register", {"email": "OLD@shop.example", "fname": "M"}, T0 - dt.timedelta(hours=1)),
            _request(3, "/register", {"email": "LIVE@shop.example\t"}, T0),
            _request(4, "/register", {"email": "   "}, T0)]
    t = ShopTables.from_rows(spark, {"user_customers": users, "shop_requests": reqs})
    got = [(r.email_key, r.request_id, r.fname) for r in accounts.register_customers(spark, t).collect()]
    assert got == [("old@shop.example", 2, "M")]


def test_depletion_skips_id_zero_and_null_and_may_go_negative(spark, shop):
    t = shop.with_tables(paper=ShopTables.from_rows(spark, {"paper": [
        {"id_paper": 0, "name_paper": "-", "amount_paper": 5, "ratio_paper": 1}]}).paper)
    got = {(r.material, r.id): (r.draws, r.amount_before, r.amount_after)
           for r in fulfilment.deplete_stock(spark, t).collect()}
    # Bills b1 (send 1) and b2 (send 1): lines l1 (p1) and l2, l3 (p2, p3 have no recipe ids).
    assert got == {("flowers", 1): (1, 3, 1)}
    with_acc = {(r.material, r.id) for r in fulfilment.deplete_stock_with_accessories(spark, t).collect()}
    assert with_acc == {("flowers", 1)}        # accessory 7 names no accessories row


STREAMS = {"requests_stream_ingest", "cart_stream", "revenue_by_month_stream"}


@pytest.mark.parametrize("name", sorted(set(QUERIES) - STREAMS))
def test_every_query_runs_on_empty_tables(spark, name):
    t = ShopTables.from_rows(spark, {})
    rows = QUERIES[name](spark, t).collect()
    if name in {"catalog_count", "best_seller_row_count", "revenue_total_custom", "revenue_total_products",
                "preorder_kpis", "order_kpis"} or name.startswith("stock_tiers"):
        assert len(rows) >= 1


@pytest.mark.parametrize("query", [orders.bill_lines, orders.bill_lines_all])
def test_lines_of_a_popular_product_are_not_sorted_to_find_it(spark, query):
    lines = [{"id_detail_flower": f"l{i:03}", "bill_id_flower": f"b{i % 50}" if i % 3 else None, "id_bflower": "p1",
              "amount": i} for i in range(300)]
    t = ShopTables.from_rows(spark, {"bill_detail_flower": lines + lines[:20], "bunch_flowers": [product("p1", "Rose")]})
    found = query(spark, t)
    joins = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [id_bflower" in x]
    assert joins and all("ShuffledHashJoin" in x for x in joins)
    first = {}
    for x in lines:
        first.setdefault(x["bill_id_flower"] if query is orders.bill_lines else x["id_detail_flower"], x)
    assert sorted((r.id, r.amount, r.name_code) for r in found.collect()) == sorted(
        (x["id_detail_flower"], x["amount"], "Rose") for x in first.values())
