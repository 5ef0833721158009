"""Requests with amounts and payment fields that are no plain numbers.  All requests are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from posy.functions.columns import as_int
from posy.plans.carts import cart_add_batch
from posy.plans.fulfilment import update_bill_payment
from posy.sources.tables import ShopTables
from posy.streaming import jobs
from posy.streaming.common import all_rows

AT = dt.datetime(2025, 1, 1)
AMOUNTS = {1: 2, 2: "99999999999", 3: "NaN", 4: "5d", 5: "Infinity", 6: " 3 ", 7: True, 8: "0x1F", 9: 0, 10: "2.5e1", 11: "", 12: None, 13: -1}


def cart_log() -> list[tuple]:
    users = {2: "u1"}
    return [(i, AT, "/add_cart", None, json.dumps({"id_bflower": "p", "user_id": users.get(i, f"u{i}"), "amount": a, "price": 5}))
            for i, a in AMOUNTS.items()]


def test_cart_stream_equals_the_batch_and_sets_unusable_requests_aside(spark, scratch):
    t = ShopTables.from_rows(spark, {"shop_requests": cart_log()})
    t.shop_requests.write.parquet(f"{scratch}/shop_requests.parquet")
    jobs.start_cart_stream(spark, scratch, t, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    jobs.start_cart_quarantine(spark, scratch, f"{scratch}/out", f"{scratch}/progress_2").awaitTermination()
    batch = {r.user_id: r.amount for r in cart_add_batch(spark, t).collect()}
    assert batch == {"u1": 2, "u6": 3, "u10": 25, "u13": -1}
    assert {r.user_id: r.amount for r in jobs.read_cart_lines(spark, f"{scratch}/out").collect()} == batch
    aside = all_rows(spark, f"{scratch}/out/quarantine", "request_id BIGINT").collect()
    assert {r.request_id for r in aside} == {2, 3, 4, 5, 7, 8, 9, 11, 12} and all(r.reason for r in aside)


def test_empty_payment_fields_take_their_defaults(spark):
    fields = {"empty": {"total_payment": "", "send_state": "", "comment": ""}, "absent": {}, "null": {"total_payment": None, "send_state": None},
              "given": {"total_payment": "12.50", "send_state": 2, "comment": "ok"}}
    t = ShopTables.from_rows(spark, {
        "bill_flower": [{"id_bill_flower": b, "total_payment": Decimal(9), "status_send": 1} for b in fields],
        "shop_requests": [(i, AT, "/update_billPayment", None, json.dumps({"flowerData": {"id": b, **f}})) for i, (b, f) in enumerate(fields.items())]})
    got = {r.id_bill_flower: tuple(r[1:4]) for r in update_bill_payment(spark, t).collect()}
    assert got == {"empty": (0, 0, ""), "absent": (0, 0, ""), "null": (0, 0, ""), "given": (Decimal("12.50"), 2, "ok")}


def test_a_missing_number_stays_missing(spark):
    rows = spark.createDataFrame([(None,), (5,), (2**40,), (-2**40,)], "n long")
    assert [r[0] for r in rows.select(as_int(rows.n)).collect()] == [None, 5, 2**31 - 1, -2**31]
