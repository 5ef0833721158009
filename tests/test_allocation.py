"""Running totals over ranges, and stock allocation compared with one request at a time."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from posy.operators.running import running
from posy.plans import fulfilment
from posy.sources.tables import ShopTables


def test_running_equals_a_loop(spark):
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [(rng.choice(keys), i // 2, i, rng.choice([None, 1, 2, 5]), rng.choice([None, None, f"v{i}"])) for i in range(2000)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "key string, at int, id int, n long, v string").repartition(5)
    got = running(table, ["key"], ["at", "id"], totals=["n"], lasts=["v"]).collect()
    total, last, expected = defaultdict(int), {}, set()
    for key, at, i, n, v in sorted(rows, key=lambda r: r[1:3]):
        last[key] = v if v is not None else last.get(key)
        expected.add((key, at, i, n, v, total[key], last[key]))
        total[key] += n or 0
    assert set(map(tuple, got)) == expected and len(got) == len(rows)


def one_by_one(t: ShopTables) -> set[tuple]:
    requests = (fulfilment.bill_payment_requests(t).where("status_send = 1").orderBy("received_at", "request_id").collect())
    lines = defaultdict(set)
    for line in t.bill_detail_flower.collect():
        lines[line.bill_id_flower].add((line.id_detail_flower, line.id_bflower, line.id_create_bflower))
    recipes = {r.id_bflower: (r.id_flower, r.paper_id, r.paper_m_id) for r in t.bunch_flowers.collect()}
    bundles = {r.id_df: (r.flower_id, r.paper_id, r.pm_id) for r in t.detail_flowers.collect()}
    stock = {(r.material, r.id): [r.amount, r.ratio] for r in fulfilment.material_rows(t).collect()}
    ran_out, out = set(), set()
    for request in requests:
        needed = defaultdict(int)
        for _, product, bundle in lines[request.id_bill_flower]:
            recipe = {1: recipes.get(product), 2: bundles.get(bundle)}.get(request.choose)
            for row in zip(("flowers", "paper", "paper_money"), recipe or (), strict=False):
                if (row[1] or 0) > 0 and row in stock:
                    needed[row] += stock[row][1]
        for row, units in needed.items():
            short = max(0, units - max(0, stock[row][0]))
            stock[row][0] -= units
            out.add((request.request_id, *row, units, stock[row][0], short, short > 0 and row not in ran_out))
            if short:
                ran_out.add(row)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_allocation_equals_one_request_at_a_time(spark, request, folder):
    t = ShopTables(spark, request.getfixturevalue(folder))
    got = fulfilment.stock_allocation(spark, t).collect()
    expected = one_by_one(t)
    assert set(map(tuple, got)) == expected and len(got) == len(expected) > 100
    final = {(r.material, r.id): r.amount for r in fulfilment.fulfil_bills(spark, t).collect()}
    assert {(r.material, r.id): r.balance for r in sorted(got, key=lambda r: -r.balance)} == final


def test_a_small_stock_runs_out_once(spark):
    day = dt.datetime(2025, 1, 1)

    def asks(request_id: int, hour: int, bill: str) -> tuple:
        return (request_id, day.replace(hour=hour), "/update_billPayment", None,
                f'{{"choose": 1, "flowerData": {{"id": "{bill}", "send_state": 1}}}}')

    t = ShopTables.from_rows(spark, {
        "shop_requests": [asks(3, 1, "two"), asks(1, 2, "one"), asks(1, 2, "one"), asks(2, 2, "two"), asks(4, 9, "none")],
        "bill_detail_flower": [dict(id_detail_flower=i, bill_id_flower=b, id_bflower="rose", amount=9) for i, b in
                               (("x", "one"), ("y", "two"), ("z", "two"), ("z", "two"))],
        "bunch_flowers": [dict(id_bflower="rose", id_flower=7, paper_id=0, paper_m_id=99)],
        "flowers": [dict(id_flower=7, amount_flower=10, ratio_flower=3)]})
    got = {r.request_id: tuple(r[3:]) for r in fulfilment.stock_allocation(spark, t).collect()}
    # Needed, balance, short, first short; in order of time, then request.
    assert got == {3: (6, 4, 0, False), 1: (3, 1, 0, False), 2: (6, -5, 5, True)}
