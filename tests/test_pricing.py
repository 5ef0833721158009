"""List prices in force compared with a search through each product's edits."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from posy.plans.pricing import list_price_changes, price_in_force
from posy.sources.tables import ShopTables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_equals_a_search_through_all_edits(spark, request, folder):
    t = ShopTables(spark, request.getfixturevalue(folder))
    edits = defaultdict(list)
    for e in list_price_changes(t).collect():
        edits[e.product].append((e.at, e.request_id, e.list_price))
    products = {p.id_bflower: p.price for p in t.bunch_flowers.collect()}
    bills = {b.id_bill_flower: b.create_up for b in t.bill_flower.where("status = 1 AND delete_up IS NULL").collect()}
    expected = set()
    for line in t.bill_detail_flower.where("delete_up IS NULL").distinct().collect():
        if line.id_bflower in products and line.bill_id_flower in bills:
            at = bills[line.bill_id_flower]
            _, edit, price = max((e for e in edits[line.id_bflower] if e[0] <= at), default=(None, None, products[line.id_bflower]))
            expected.add((line.id_detail_flower, line.id_bflower, at, line.price, price,
                          None if line.price is None else line.price - price, edit))
    got = price_in_force(spark, t).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected) > 100
    assert any(r.request_id for r in got) and any(r.request_id is None for r in got)


def test_edits_hold_from_their_own_moment(spark, small_prices):
    got = {r.id_detail_flower: (r.list_price, r.difference, r.request_id) for r in price_in_force(spark, small_prices).collect()}
    assert {k: (float(a), None if b is None else float(b), c) for k, (a, b, c) in got.items()} == {
        "before": (100, -10, None), "same moment": (120, -30, 3), "after": (80, None, 4)}


@pytest.fixture
def small_prices(spark) -> ShopTables:
    """One product with edits at hours 2 (two of them) and 4; lines at hours 1, 2 and 5."""
    hour = [dt.datetime(2025, 1, 1, h) for h in range(6)]
    lines = [("before", "b1", 90), ("same moment", "b2", 90), ("after", "b5", None), ("other product", "b5", 1)]

    def edit(request_id: int, at: int, price: str, product: str = "rose") -> tuple:
        return (request_id, hour[at], "/update_bflower", None, f'{{"id_bflower": "{product}", "bflowerData": {{"price": {price}}}}}')

    return ShopTables.from_rows(spark, {
        "bunch_flowers": [dict(id_bflower="rose", price=Decimal(100)), dict(id_bflower="gone", price=Decimal(5), delete_up=hour[0])],
        "staff_edits": [edit(4, 4, '"80.00"'), edit(3, 2, "120"), edit(2, 2, "110"), edit(5, 4, '"80 baht"'), edit(6, 0, "1", "gone")],
        "bill_flower": [dict(id_bill_flower=f"b{h}", status=1, create_up=hour[h]) for h in (1, 2, 5)],
        "bill_detail_flower": [dict(id_detail_flower=i, bill_id_flower=b, price=None if p is None else Decimal(p),
                                    id_bflower="unknown" if i == "other product" else "rose") for i, b, p in lines]})
