"""Change jobs on made-up requests: unique ids over several runs, odd requests set aside, table folders."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from posy.plans import accounts, carts, checkout
from posy.sources.schema import SHOP_SCHEMAS
from posy.sources.tables import ShopTables
from posy.streaming import jobs as streams

T0 = dt.datetime(2025, 1, 1)


def request(i, route, body):
    body = body if isinstance(body, str) else json.dumps(body)
    return {"request_id": i, "received_at": T0 + dt.timedelta(minutes=i), "route": route, "user_id": "u", "body": body}


def shop(spark, requests, **tables):
    rows = {name: [] for name in SHOP_SCHEMAS} | {"shop_requests": requests}
    return ShopTables.from_rows(spark, rows).with_tables(**tables)


def add(i, amount=1, product="p"):
    return request(i, "/add_cart", {"id_bflower": product, "amount": amount, "user_id": "u", "price": 5, "txt_send": ""})


def test_an_email_registered_again_gets_a_new_account_id(spark):
    first = accounts.apply_registrations(spark, shop(spark, [request(1, "/register", {"email": "a@b.example"})]))
    gone = first.user_customers.selectExpr("* EXCEPT (delete_up)", "TIMESTAMP_NTZ '2025-02-01' AS delete_up")
    gone = gone.select(*first.user_customers.columns)
    again = accounts.apply_registrations(
        spark, shop(spark, [request(2, "/register", {"email": "A@b.example"})], user_customers=gone)).user_customers
    assert again.count() == again.select("id_uc").distinct().count() == 2


def test_lines_added_after_a_checkout_get_new_ids(spark):
    first = carts.apply_cart_adds(spark, shop(spark, [add(1)]))
    paid = first.bill_flower.selectExpr(*[f"1 AS {c}" if c == "status" else c for c in first.bill_flower.columns])
    again = carts.apply_cart_adds(spark, shop(spark, [add(2)], bill_flower=paid,
                                              bill_detail_flower=first.bill_detail_flower))
    for table, key in ((again.bill_flower, "id_bill_flower"), (again.bill_detail_flower, "id_detail_flower")):
        assert table.count() == table.select(key).distinct().count() == 2


def test_oversized_amounts_are_set_aside(spark):
    result = carts.apply_cart_adds(spark, shop(spark, [add(1), add(2, "99999999999"), add(3, 2**31 - 1), request(4, "/add_cart", "{")]))
    assert [r.amount for r in result.summary.collect()] == [2**31 - 1]
    assert {r.request_id: r.reason for r in result.quarantine.collect()} == {
        2: "amount out of range", 4: "body is not valid JSON"}


def test_checkout_keeps_amounts_given_as_text_and_sets_large_totals_aside(spark):
    def buy(i, amount, price):
        cart = json.dumps([{"id_product": "p", "amount": amount, "price": price, "choose": 1}])
        return request(i, "/payment_insert_bill", {"user_id": "u", "cart": cart, "recieve": "[]", "Address": "[]"})

    result = checkout.apply_checkout_products(spark, shop(spark, [buy(1, "2.0", 5), buy(2, 99999999999, 99999999999),
                                                                 buy(3, 1, "dear")]))
    assert {r.amount for r in result.bill_detail_flower.collect()} == {2, 1}
    assert sorted((r.total_payment is None, r.total_payment) for r in result.bill_flower.collect())[0] == (False, 10)
    assert [(r.request_id, r.reason) for r in result.quarantine.collect()] == [(2, "total out of range")]


def test_streams_read_folders_of_part_files(spark, sf0001, scratch):
    for table in ("shop_requests", "bill_flower", "bill_detail_flower"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for stream in (streams.requests_stream_ingest, streams.cart_stream, streams.revenue_by_month_stream):
        assert sorted(map(str, stream(spark, scratch).collect())) == sorted(map(str, stream(spark, sf0001).collect())) != []
