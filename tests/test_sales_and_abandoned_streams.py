"""Daily sales and abandoned carts: any order of arrival and any restart gives what a plain loop gives."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import shutil
from collections import defaultdict

import pytest

from posy.sources.tables import ShopTables
from posy.streaming import abandoned, jobs

WEEK = dt.timedelta(days=7)


def arrivals(df, folder: str, table: str, n: int, seed: int):
    """Write ``df`` as ``n`` files dealt at random, one of them twice; give them to ``folder`` one by one."""
    os.makedirs(folder, exist_ok=True)
    df.repartition(n).write.parquet(f"{folder}/_staged_{table}")
    files = sorted(f for f in os.listdir(f"{folder}/_staged_{table}") if f.endswith(".parquet"))
    random.Random(seed).shuffle(files)
    for i, name in enumerate([*files, files[0]]):
        shutil.copy(f"{folder}/_staged_{table}/{name}", f"{folder}/{table}_{i}.parquet")
        yield i


def plain_sales(t: ShopTables) -> dict:
    bills = {b.id_bill_flower: b for b in t.bill_flower.where("delete_up IS NULL AND status_send >= 1").collect()}
    days = defaultdict(lambda: [set(), 0, None])
    for line in t.bill_detail_flower.where("delete_up IS NULL").distinct().collect():
        if line.bill_id_flower in bills and (line.id_bflower is not None or line.id_create_bflower is not None):
            day = days[bills[line.bill_id_flower].create_up.date()]
            day[0].add(line.bill_id_flower)
            day[1] += line.amount
            if line.price is not None:
                day[2] = (day[2] or 0) + line.price * line.amount
    return {day: (len(orders), units, revenue) for day, (orders, units, revenue) in days.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_sales(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert {r.day: tuple(r[1:]) for r in jobs.daily_sales_stream(spark, path).collect()} == plain_sales(ShopTables(spark, path))


def test_daily_sales_in_any_order_with_restarts(spark, sf0001, scratch):
    t, source = ShopTables(spark, sf0001), f"{scratch}/source"
    lines, bills = arrivals(t.bill_detail_flower, source, "bill_detail_flower", 3, 1), arrivals(t.bill_flower, source, "bill_flower", 2, 2)
    for _ in range(4):
        next(lines, None)
        next(bills, None)
        jobs.start_daily_sales(spark, source, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    assert {r.day: tuple(r[1:]) for r in jobs.read_daily_sales(spark, f"{scratch}/out").collect()} == plain_sales(t)


def plain_carts(t: ShopTables) -> set[tuple]:
    """Abandoned carts, request by request."""
    users, latest = defaultdict(list), max(r.received_at for r in t.shop_requests.collect())
    for e in abandoned.cart_events(t.shop_requests.distinct()).collect():
        users[e.user_id].append((e.at, e.request_id, e.product))
    found = set()
    for user, events in users.items():
        carts, last = [], None
        for at, _, product in sorted(events, key=lambda e: e[:2]):
            if product is None:
                if last and at <= last[-1][0] + WEEK:
                    carts.remove(last)
                last = None
            elif last and at <= last[-1][0] + WEEK:
                last.append((at, product))
            else:
                last = [(at, product)]
                carts.append(last)
        found |= {(user, c[0][0], c[-1][0], len(c), tuple(sorted({p for _, p in c}))) for c in carts if latest > c[-1][0] + WEEK}
    return found


def carts(df) -> set[tuple]:
    rows = [(*r[:4], tuple(r.products)) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_abandoned_carts(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = plain_carts(ShopTables(spark, path))
    assert carts(abandoned.abandoned_carts_stream(spark, path)) == expected and len(expected) > 100


def test_abandoned_carts_in_any_order_with_restarts(spark, scratch):
    """Few customers with many requests, so that late ones join, split and rescue carts.  The log is made up."""
    rng, start = random.Random(4), dt.datetime(2025, 1, 1)
    log = []
    for i in range(400):
        user, at = f"u{rng.randint(1, 12)}", start + dt.timedelta(hours=12 * rng.randint(0, 300))
        if rng.random() < 0.8:
            log.append((i, at, "/add_cart", None, json.dumps({"id_bflower": f"p{rng.randint(1, 4)}", "user_id": user, "amount": 1})))
        else:
            log.append((i, at, "/payment_insert_bill", None, json.dumps({"user_id": user, "cart": '[{"amount": 1}]'})))
    t = ShopTables.from_rows(spark, {"shop_requests": log})
    source, out, told = f"{scratch}/source", f"{scratch}/out", []
    for _ in arrivals(t.shop_requests, source, "shop_requests", 4, 3):
        abandoned.start_abandoned_carts(spark, source, out, f"{scratch}/progress").awaitTermination()
        told.append(carts(abandoned.read_abandoned_carts(spark, out)))
        arrived = ShopTables.from_frames(spark, {"shop_requests": spark.read.parquet(f"{source}/shop_requests_*.parquet")})
        assert told[-1] == plain_carts(arrived)
    assert len(told[-1]) > 10
    # Each cart was reported when it was first found abandoned, and not again.
    reported = spark.read.parquet(f"{out}/due")
    assert carts(reported.select(*abandoned.REPORT)) >= told[-1]
    assert reported.count() == reported.select(*abandoned.REPORT).distinct().count()
