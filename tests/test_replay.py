"""Replaying the request log: the next snapshot agrees with each route's own job."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from posy.plans import accounts, replay
from posy.session import ensure_checkpoint_dir
from posy.sources.schema import SHOP_SCHEMAS
from posy.sources.tables import ShopTables


def test_replay_counts_and_snapshot(spark, sf0001):
    counts = {r.table_name: r for r in replay.replay_requests(spark, sf0001).collect()}
    accepted = accounts.register_customers(spark, sf0001).count()
    users = counts["user_customers"]
    assert users.rows_after == users.rows_before + accepted
    for r in counts.values():
        assert r.rows_after >= r.rows_before and r.live_after <= r.rows_after
    snap = replay.replay_snapshot(spark, sf0001)
    deleted_products = (snap.bunch_flowers.where(F.col("delete_up").isNotNull()).count())
    assert deleted_products == counts["bunch_flowers"].rows_after - counts["bunch_flowers"].live_after


def test_lines_and_bills_are_written_once(spark):
    at = dt.datetime(2025, 1, 1)
    requests = [("/add_cart", {"user_id": "u", "id_bflower": "a", "amount": 2, "price": 1}),
                ("/del_billdetail_bflower_admin", {"id_bill_detail_flower": "in cart"}),
                ("/del_billdetail_bflower_admin", {"id_bill_detail_flower": "paid"}),
                ("/update_billPayment", {"choose": 1, "flowerData": {"id": "order", "send_state": 2}})]
    t = ShopTables.from_rows(spark, {name: [] for name in SHOP_SCHEMAS} | {
        "bill_flower": [{"id_bill_flower": "cart", "user_customers_id": "u", "status": 0, "create_up": at},
                        {"id_bill_flower": "order", "user_customers_id": "u", "status": 1, "create_up": at}],
        "bill_detail_flower": [{"id_detail_flower": "in cart", "bill_id_flower": "cart", "id_bflower": "a", "amount": 1},
                               {"id_detail_flower": "paid", "bill_id_flower": "order", "id_bflower": "a", "amount": 1},
                               {"id_detail_flower": "other", "bill_id_flower": "order", "id_bflower": "b", "amount": 1}],
        "shop_requests": [{"request_id": i, "received_at": at, "route": route, "user_id": "u", "body": json.dumps(body)}
                          for i, (route, body) in enumerate(requests)]})
    runs = Path(urlparse(ensure_checkpoint_dir(spark)).path, "replay_requests")
    earlier = set(runs.glob("*"))
    after = replay.replay_snapshot(spark, t)
    lines = {(x.id_detail_flower, x.amount, x.delete_up) for x in after.bill_detail_flower.collect()}
    assert lines == {("in cart", 3, at), ("paid", 1, at), ("other", 1, None)}
    assert {(b.id_bill_flower, b.status_send) for b in after.bill_flower.collect()} == {("cart", None), ("order", 2)}
    [run] = set(runs.glob("*")) - earlier
    for table in ("bill_flower", "bill_detail_flower", "send_flowers"):
        assert len(list(run.rglob(table))) == 1
