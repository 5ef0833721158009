"""Request-log jobs against their SQL statements, plus hand-made edge cases."""

from __future__ import annotations

import pytest


def test_validity_rules_on_hand_made_requests(spark):
    import datetime as dt
    import json

    from posy.sources.requests import parsed_requests

    at = dt.datetime(2025, 1, 1)
    # Bodies below are made up for the test, including the deliberately broken ones.
    cases = {
        1: ("/add_cart", json.dumps({"id_bflower": "p", "user_id": "u", "amount": "2"}), True),
        2: ("/add_cart", json.dumps({"id_bflower": "p", "user_id": "u", "amount": 0}), False),
        3: ("/add_cart", json.dumps({"id_bflower": "", "user_id": "u", "amount": 1}), False),
        4: ("/add_cart", '{"id_bflower": "p", "user_id": "u", "amount": 1', False),
        5: ("/add_cart", json.dumps(["not", "an", "object"]), False),
        6: ("/payment_insert_bill", json.dumps({"user_id": "u", "cart": "[]"}), False),
        7: ("/payment_insert_bill", json.dumps({"user_id": "u", "cart": '[{"id_product": "x"'}), False),
        8: ("/payment_insert_bill", json.dumps({"user_id": "u", "cart": json.dumps([{"amount": 1}])}), True),
        9: ("/register", json.dumps({"email": "  \t"}), False),
        10: ("/register", json.dumps({"email": " a@b.example "}), True),
        11: ("/update_billPayment", json.dumps({"flowerData": {"id": "b1"}}), True),
        12: ("/update_billPayment", json.dumps({"flowerData": {"id": None}}), False),
        13: ("/unknown", json.dumps({"id": "x"}), False),
        14: ("/del_detail_cart", json.dumps({"bill_detail_id": "l1"}), True),
    }
    rows = [(rid, at, route, None, body) for rid, (route, body, _) in cases.items()]
    rows.append((1, at, "/add_cart", None, cases[1][1]))          # the same request delivered twice
    log = spark.createDataFrame(rows, "request_id BIGINT, received_at TIMESTAMP_NTZ, route STRING, "
                                      "user_id STRING, body STRING")
    got = {r.request_id: (r.is_valid, r.reason) for r in parsed_requests(log).collect()}
    assert len(got) == len(cases)
    assert {rid: v for rid, (v, _) in got.items()} == {rid: ok for rid, (_, _, ok) in cases.items()}
    assert got[4][1] == "body is not valid JSON"
    assert got[5][1] == "body is not a JSON object"
    assert got[13][1] == "unknown route"
