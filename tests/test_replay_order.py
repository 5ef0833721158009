"""Replayed carts against a plain loop that applies made-up requests one at a time."""

from __future__ import annotations

import datetime as dt
import json
import random

from posy.plans.replay import replay_snapshot
from posy.sources.schema import SHOP_SCHEMAS
from posy.sources.tables import ShopTables

T0 = dt.datetime(2025, 1, 1)


def test_carts_follow_received_order(spark):
    rng = random.Random(4)
    lines, bills, requests = [], [], []
    for u in range(150):
        user, cart = f"u{u}", f"cart{u}"
        held = rng.sample("ab", rng.randrange(3))  # a cart holds one line per product
        mine = [f"{user}-{product}" for product in held]
        if mine or u % 2:
            bills.append({"id_bill_flower": cart, "user_customers_id": user, "status": 0, "create_up": T0})
        lines += [{"id_detail_flower": i, "bill_id_flower": cart, "id_bflower": i[-1], "amount": 10,
                   "txt_send_flower": "start"} for i in mine]
        for _ in range(rng.randrange(1, 9)):
            i = len(requests)
            route, body = "/add_cart", {"user_id": user, "id_bflower": rng.choice("ab"), "amount": rng.randrange(1, 9),
                                        "price": 1, "txt_send": f"add {i}"}
            if mine and rng.random() < 0.5:
                line = rng.choice(mine)
                route, body = rng.choice([
                    ("/update_detail_cart", {"id": line, "amount": rng.randrange(20, 99), "txt_send_flower": f"edit {i}"}),
                    ("/del_detail_cart", {"bill_detail_id": line}),
                    ("/payment_insert_bill", {"user_id": user, "cart": json.dumps(
                        [{"choose": "2", "id_product": line, "amount": 1, "price": 1}])})])
            requests.append({"request_id": i, "received_at": T0 + dt.timedelta(seconds=rng.randrange(500)), "route": route,
                             "user_id": user, "body": json.dumps(body)})
    t = ShopTables.from_rows(spark, {name: [] for name in SHOP_SCHEMAS} | {
        "bill_detail_flower": lines, "bill_flower": bills, "shop_requests": requests})

    # Line id -> [user, in the open cart, product, amount, text]
    want = {x["id_detail_flower"]: [x["id_detail_flower"].split("-")[0], True, x["id_bflower"], 10, "start"] for x in lines}
    for r in sorted(requests, key=lambda r: (r["received_at"], r["request_id"])):
        body = json.loads(r["body"])
        if r["route"] == "/add_cart":
            same = [i for i, x in want.items() if x[:3] == [r["user_id"], True, body["id_bflower"]]]
            if same:
                want[same[0]][3] += body["amount"]
            else:
                want[f"new {r['request_id']}"] = [r["user_id"], True, body["id_bflower"], body["amount"], body["txt_send"]]
        elif r["route"] == "/update_detail_cart" and body["id"] in want:
            want[body["id"]][3:] = [body["amount"], body["txt_send_flower"]]
        elif r["route"] == "/del_detail_cart":
            want.pop(body["bill_detail_id"], None)
        elif r["route"] == "/payment_insert_bill":
            line = json.loads(body["cart"])[0]["id_product"]
            if line in want:
                want[line][1] = False

    after = replay_snapshot(spark, t)
    owner = {b.id_bill_flower: (b.user_customers_id, b.status == 0) for b in after.bill_flower.collect()}
    got = [[*owner[x.bill_id_flower], x.id_bflower, x.amount, x.txt_send_flower] for x in after.bill_detail_flower.collect()]
    assert sorted(got) == sorted(want.values())
