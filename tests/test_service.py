"""Waiting times against a walk through all requests, and over made-up orders worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from statistics import median

import pytest

from posy.plans.service import fulfilment_times, state_changes
from posy.sources.tables import ShopTables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_times_equal_a_walk_through_all_requests(spark, request, folder):
    t = ShopTables(spark, request.getfixturevalue(folder))
    changes = defaultdict(list)
    for r in state_changes(t).collect():
        changes[r.id_bill_flower].append((r.at, r.state))
    months = defaultdict(lambda: (set(), [], []))
    for b in t.bill_flower.where("status = 1 AND delete_up IS NULL").distinct().collect():
        orders, *waits = months[b.create_up.strftime("%Y-%m")]
        orders.add(b.id_bill_flower)
        for hours, states in zip(waits, ([1], [2, 3]), strict=True):
            at = min((at for at, state in changes[b.id_bill_flower] if state in states and at >= b.create_up), default=None)
            if at:
                hours.append((at - b.create_up).total_seconds() / 3600)
    found = {r.month: tuple(r)[1:] for r in fulfilment_times(spark, t).collect()}
    assert set(found) == set(months)
    for month, (orders, confirm, done) in months.items():
        assert found[month] == (len(orders), len(confirm), len(done), pytest.approx(median(confirm)) if confirm else None,
                                pytest.approx(median(done)) if done else None)


def test_times_by_hand(spark):
    """Made-up orders at midnight: a waits 2 h, then 10 h; b is done without confirmation; c's only change is too early."""
    day = dt.datetime(2024, 5, 1)

    def paid(request_id, hour, bill, state):
        return (request_id, day + dt.timedelta(hours=hour), "/update_billPayment", None,
                json.dumps({"choose": 1, "flowerData": {"id": bill, "send_state": state}}))

    def staff(request_id, hour, bill, state, **more):
        return (request_id, day + dt.timedelta(hours=hour), "/update_bill", None,
                json.dumps({"flowerData": {"id": bill, "send_state": state, **more}}))

    shop = ShopTables.from_rows(spark, {
        "bill_flower": [dict(id_bill_flower=b, status=s, create_up=day) for b, s in [("a", 1), ("b", 1), ("c", 1), ("cart", 0)]],
        "shop_requests": [paid(1, 2, "a", "1"), paid(1, 2, "a", "1"), paid(2, 3, "a", 1), paid(3, -1, "c", 1), paid(4, 1, "cart", 1)],
        "staff_edits": [staff(1, 10, "a", 2), staff(2, 5, "b", "3"), staff(3, 1, "b", 1, flower_id="many")]})
    assert list(map(tuple, fulfilment_times(spark, shop).collect())) == [("2024-05", 3, 1, 2, 2.0, 7.5)]
