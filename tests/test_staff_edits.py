"""Staff edits on made-up rows and forms, with the expected values written out."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from posy.plans.staff_edits import apply_catalog_edits, apply_order_edits
from posy.sources.schema import SHOP_SCHEMAS
from posy.sources.tables import ShopTables

T0, GONE = dt.datetime(2025, 1, 1), dt.datetime(2024, 6, 1)


def edit(i, route, body, minute=None):
    return {"request_id": i, "received_at": T0 + dt.timedelta(minutes=i if minute is None else minute), "route": route,
            "user_id": "staff", "body": body if isinstance(body, str) else json.dumps(body)}


def shop(spark, edits, **rows):
    return ShopTables.from_rows(spark, {name: [] for name in SHOP_SCHEMAS} | {"staff_edits": edits} | rows)


def test_order_edits(spark):
    line = {"id_detail_flower": "l", "bill_id_flower": "b", "amount": 1, "price": Decimal(9), "txt_send_flower": "old"}
    first = edit(1, "/update_billdetail",
                 {"flowerData": {"id": "l", "price": " 2.50 ", "amount": "3", "id_bflower": "p", "txt_send_flower": "one"}})
    t = shop(spark, [
        first, first,
        # Arrives later, was received earlier: loses.
        edit(2, "/update_billdetail", {"flowerData": {"id": "l", "price": 7, "amount": 7}}, minute=0),
        edit(3, "/update_bill", {"flowerData": {"id_detail_flower": "l", "price": None, "txt_send_flower": "two", "id_df": "x",
                                                "flower_id": 5, "id": "gone", "send_state": 2}}),
        edit(4, "/update_sendBill", {"flowerData": {"id_send_flowers": "a", "fname": "Ann", "zip_code": 10000,
                                                    "date_send": "2025-03-30T02:30:00.125Z"}}),
        edit(5, "/update_sendBill", {"flowerData": {"id_send_flowers": "a2", "date_send": "tomorrow"}}),
        edit(6, "/update_billdetail", {"flowerData": {"id": "l", "price": "450 baht", "amount": 8}}),
        edit(7, "/update_billdetail", {"flowerData": {"id": "l", "amount": 1.5}}),
        edit(8, "/update_billdetail", '{"flowerData": {"id": "l", "amo')],
        bill_detail_flower=[line, line, {**line, "id_detail_flower": "other"}],
        detail_flowers=[{"id_df": "x", "flower_id": 1, "paper_id": 2}],
        bill_flower=[{"id_bill_flower": "gone", "status_send": 0, "delete_up": GONE}],
        send_flowers=[{"id_send_flowers": "a", "tel": "1"}, {"id_send_flowers": "a2", "date_send": T0}])
    result = apply_order_edits(spark, t)
    got = {(r.table_name, r.id, r.field): (r.value, r.request_id) for r in result.summary.collect()}
    assert {k[2]: v for k, v in got.items() if k[1] == "l"} == {
        "price": ("0.00", 3), "txt_send_flower": ("two", 3), "amount": ("3", 1), "id_bflower": ("p", 1)}
    assert {k[2]: v[0] for k, v in got.items() if k[1] == "x"} == {"flower_id": "5", "paper_id": "0", "pm_id": "0", "acc_id": "0"}
    assert got["send_flowers", "a", "date_send"] == ("2025-03-30 02:30:00.125", 4)
    assert got["send_flowers", "a", "street"] == ("0", 4) and got["send_flowers", "a", "zip_code"] == ("10000", 4)
    assert got["send_flowers", "a2", "date_send"] == (None, 5)
    assert {k[1] for k in got} == {"l", "x", "a", "a2"}
    assert {r.request_id for r in result.quarantine.collect()} == {6, 7, 8}

    lines = [(r.id_detail_flower, r.amount, r.price, r.txt_send_flower) for r in result.tables["bill_detail_flower"].collect()]
    assert sorted(lines) == [("l", 3, 0, "two")] * 2 + [("other", 1, 9, "old")]
    sent = {r.id_send_flowers: r for r in result.tables["send_flowers"].collect()}
    assert sent["a"].date_send == dt.datetime(2025, 3, 30, 2, 30, 0, 125000) and sent["a"].tel == ""
    assert sent["a2"].date_send is None
    assert result.tables["bill_flower"].first().status_send == 0


def test_catalog_edits(spark):
    product = {"name_code": "old", "price": Decimal(5), "description": "d", "status_flowers": 1}
    t = shop(spark, [
        edit(1, "/create_BFlower_admin", {"bflowerData": {"name": "new", "price": "3.5", "typef_id": 2}}),
        edit(2, "/update_bflower", {"id_bflower": "p", "bflowerData": {"name": "better", "price": 6}}),
        edit(3, "/update_status_bflower_admin", {"id_b_flower": "p", "new_Status": "0"}),
        edit(4, "/update_bflower", {"id_bflower": "gone", "bflowerData": {"name": "never"}}),
        edit(5, "/update_status_bflower_admin", {"id_b_flower": "gone", "new_Status": 0}, minute=2),
        edit(6, "/update_status_bflower_admin", {"id_b_flower": "p", "new_Status": ""}),
        edit(7, "/update_bflower", {"id_bflower": "p", "bflowerData": {"price": "1.234"}}),
        edit(8, "/update_bflower", {"id_bflower": "nowhere", "bflowerData": {}}), edit(9, "/update_bflower", "[]")],
        bunch_flowers=[{**product, "id_bflower": "p"}, {**product, "id_bflower": "gone", "delete_up": GONE},
                       {**product, "id_bflower": "same"}])
    result = apply_catalog_edits(spark, t)
    got = {r.request_id: (r.id_bflower, r.name_code, r.price, r.description, r.typef_id, r.status_flowers)
           for r in result.summary.collect()}
    assert got == {1: (None, "new", Decimal("3.50"), "", 2, 1), 3: ("p", "better", 6, "", 0, 0),
                   5: ("gone", "old", 5, "d", None, 0)}
    assert {r.request_id: r.reason for r in result.quarantine.collect()} == {
        6: "no new status", 7: "a number does not fit its column", 9: "body is not a JSON object"}
    products = result.tables["bunch_flowers"].collect()
    assert sorted(r.name_code for r in products) == ["better", "new", "old", "old"]
    assert len({r.id_bflower for r in products}) == 4 and None not in {r.id_bflower for r in products}
