"""The change feed compared with a row by row comparison of both snapshots."""

from __future__ import annotations

from collections import Counter

import pytest

from posy.operators.snapshots import snapshot_changes
from posy.plans.change_feed import FEED_TABLES, after_staff_requests, staff_change_feed
from posy.plans.staff_edits import added_products
from posy.sources.schema import DELETED_COL
from posy.sources.tables import ShopTables


def test_differences_of_odd_rows(spark):
    schema = "id string, b string, a long"
    before = spark.createDataFrame([("same", None, 1), ("same", None, 1), ("gone", "x", 1), ("null", None, 0), ("case", "Rose", None),
                                    ("both", "", None), (None, "x", 1)], schema)
    after = spark.createDataFrame([("same", None, 1), ("new", None, None), ("new", None, None), ("null", "", 0), ("case", "rose", None),
                                   ("both", None, 0), (None, "y", 1)], schema)
    got = {r.id: (r.change, r.changed_columns) for r in snapshot_changes(before, after, "id").collect()}
    assert got == {"gone": ("removed", None), "new": ("added", None), "null": ("changed", ["b"]), "case": ("changed", ["b"]),
                   "both": ("changed", ["a", "b"])}
    assert snapshot_changes(before, before, "id").collect() == []
    assert snapshot_changes(before.limit(0), before.limit(0), "id").collect() == []


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_feed_equals_comparing_row_by_row(spark, request, folder):
    t = ShopTables(spark, request.getfixturevalue(folder))
    after, expected = after_staff_requests(spark, t), {}
    requests = {r.id_bflower: str(r.request_id) for r in added_products(t).collect()}
    for name in FEED_TABLES:
        old, new = [{r[0]: r for r in tables.table(name).where(f"{DELETED_COL[name]} IS NULL").collect()} for tables in (t, after)]
        for key in old.keys() | new.keys():
            if key not in old:
                expected[name, requests.get(key, key)] = "added", None
            elif key not in new:
                expected[name, key] = "removed", None
            elif old[key] != new[key]:
                expected[name, key] = "changed", tuple(sorted(c for c in old[key].__fields__ if old[key][c] != new[key][c]))
    got = staff_change_feed(spark, t).collect()
    assert {(r.table_name, r.id): (r.change, r.changed_columns and tuple(r.changed_columns)) for r in got} == expected
    assert len(got) == len(expected) and len(Counter(r.change for r in got)) == 3
